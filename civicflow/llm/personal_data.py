"""Personal data in texts: fixed patterns plus spans learned by weak supervision.

Email addresses, IP addresses, payment cards and international phone numbers are
found by pattern and arithmetic checks.  Further candidates have no certain
pattern: digit groups, and pairs of capitalised words that start with a common
given name or follow a word like "Mr." or "name:".  Several labelers vote on each
one by its form, by lists of given names and of common words, and by the words
before it.  Expectation maximisation estimates from their agreement how reliable
each labeler is, and the resulting probabilities train a logistic classifier of
spans, which decides by the candidate's features also where every labeler
abstains.  Numbers and names are estimated apart, so the more frequent kind does
not decide on the other.

Everything that touches rows is a Spark SQL expression.  The fit needs only the
number of candidates per vote and feature pattern, a table of bounded size.

Null texts count as empty and have no spans.  Rows are read one by one, so
repeated rows and nulls elsewhere change nothing; without candidates the
classifier accepts none, and an empty table gives an empty result.  Starts and
ends count code points; ends are exclusive.  Array functions never copy what they
have built so far once for each match, so a text with very many matches takes time
nearly in proportion to them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import without

SPAN = "array<struct<start: int, end: int, text: string, before: string>>"

LOCAL = "[A-Za-z0-9._%+-]"
# The patterns take whole runs of characters without backtracking, so their time
# is linear in the text.  A run is entered at its first character only, or where
# the last match ended.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this cannot hold a match; finding it is much cheaper than the pattern.
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

# Common given names in the languages of the corpus.
GIVEN_NAMES = ("Anna", "Antonio", "Carlos", "Carmen", "Charles", "Claire", "David", "Elizabeth", "Emma", "François",
               "Hans", "James", "Jean", "Jennifer", "John", "José", "Juan", "Julia", "Klaus", "Laura", "Linda",
               "Lucía", "Marie", "María", "Mary", "Michael", "Patricia", "Peter", "Pierre", "Robert", "Sarah",
               "Sophie", "Stefan", "Susan", "Thomas", "Ursula", "William")
# Words that announce personal data.
CUES = ("account", "appelez", "born", "call", "contact", "dr", "fax", "llame", "mr", "mrs", "ms", "name", "nom",
        "nombre", "passport", "phone", "señor", "ssn", "tel", "telefon", "teléfono", "téléphone")
# Capitalised words of places, organisations, forms and headings, which a person's name seldom holds.
COMMON_WORDS = ("Academy", "Address", "Agency", "And", "Association", "Avenue", "Bank", "Board", "Calle", "Center",
                "Centre", "Church", "City", "Club", "College", "Committee", "Company", "Corporation", "Council",
                "County", "Customer", "Date", "Department", "Desk", "Email", "First", "For", "Foundation", "Group",
                "Help", "Hospital", "Hotel", "House", "Information", "Institute", "International", "Lake", "Last",
                "Line", "Museum", "National", "New", "North", "Now", "Number", "Of", "Office", "Our", "Park", "Place",
                "Police", "Press", "River", "Road", "Rue", "Sales", "School", "Service", "Services", "South", "Station",
                "Store", "Street", "Support", "Team", "The", "This", "Today", "United", "University", "Us", "Your")

NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)*+"
# The look ahead comes first: two capitalised words in a row are rare, and the look back is dear.
AFTER_CUE = rf"(?=\p{{Lu}}[\p{{L}}'’-]*+ \p{{Lu}})(?<=(?<!\p{{L}})(?i:{'|'.join(CUES)})[ .:#]{{1,3}})"
CANDIDATE = (r"(?<![0-9A-Za-z+.@-])\(?[0-9]{2,4}\)?(?:[ -][0-9]{2,4}){1,3}(?![0-9A-Za-z@-]|\.[0-9])"
             rf"|(?<!\p{{L}})(?:{'|'.join(GIVEN_NAMES)}) {NAME_WORD}|{AFTER_CUE}{NAME_WORD} {NAME_WORD}")
GIVEN = rf"^(?:{'|'.join(GIVEN_NAMES)}) "
COMMON = rf"(?:^| )(?:{'|'.join(COMMON_WORDS)})(?: |$)"
TITLE = r"(?i)(?:^|[^\p{L}])(?:dr|mrs?|ms|name|nom|nombre|señor)[ .:#]*$"
# Words that stand before places and things rather than before people.
ARTICLE = r"(?i)(?:^|[^\p{L}])(?:at|the|in|near|on|la|el|le|der|die|das) $"
CONTEXT_CHARS = 24


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each item of an array combined with all before it.

    Combines items 1, 2, 4, ... places apart, so the passes over the array grow
    with the logarithm of its size.
    """
    def scan(values: Column) -> Column:
        distances = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda far: far < F.size(values))
        return F.aggregate(distances, values, lambda done, far: F.transform(
            done, lambda item, i: F.when(i >= far, combine(F.get(done, i - far), item)).otherwise(item)))

    return _let(items, scan)


def find_spans(text: Column, pattern: str, needed: str | None = None) -> Column:
    """All leftmost, non-overlapping matches of ``pattern``, with their places in the text and the
    characters before them, as far as the last match."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    # There is one gap more than matches; its part has no text and is left out.
    parts = F.filter(F.zip_with(matches, gaps, lambda m, gap: F.struct(
        m.alias("text"), F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"))),
        lambda part: part["text"].isNotNull())

    def place(found: Column) -> Column:
        ends = running(F.transform(found, lambda part: part["gap"] + F.length(part["text"])), lambda a, b: a + b)
        return F.zip_with(found, ends, lambda part, end: F.struct(
            (end - F.length(part["text"])).alias("start"), end.alias("end"), part["text"].alias("text"),
            part["before"].alias("before")))

    possible = text.rlike(pattern) if needed is None else F.contains(text, F.lit(needed))
    return F.when(possible, _let(parts, place)).otherwise(F.array().cast(SPAN))


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of each fixed kind; matches that fail the kind's check are left out."""
    checks = {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["text"].rlike(IP_PARTS),
        "card": lambda span: F.call_function("luhn_check", _digits(span["text"])),
        "phone": lambda span: F.length(_digits(span["text"])).between(8, 15),
    }
    return {kind: F.filter(find_spans(text, pattern, NEEDED[kind]), checks[kind])
            for kind, pattern in PATTERNS.items()}


def _labelers(span: Column, before: Column) -> list[Column]:
    """Votes on one candidate: 1 personal, 0 not, -1 abstains."""
    content = span["text"]
    number = content.rlike("^[(0-9]")
    common = content.rlike(COMMON)
    cue = before.rlike(rf"(?i)(?:^|[^\p{{L}}])(?:{'|'.join(CUES)})[ .:#]*$")

    def vote(personal: Column, harmless: Column) -> Column:
        return F.when(personal, 1).when(harmless, 0).otherwise(-1)

    return [
        vote(content.rlike(r"^(\([0-9]{3}\)|[0-9]{3})[ -][0-9]{3}[ -][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$")
             | (~number & ~common),
             F.when(number, ~F.length(_digits(content)).between(7, 15)).otherwise(common)),
        vote(content.rlike(GIVEN), F.lit(False)),
        # Nearly every name that is not on the list was found by its cue, which then tells only for numbers and
        # listed names; a title or the word for "name" tells for all.
        vote(cue & (number | content.rlike(GIVEN) | before.rlike(TITLE)),
             F.when(number, before.rlike(r"(?i)(?:page|figure|table|version|isbn|item|no)[ .:]*$"))
             .otherwise(before.rlike(ARTICLE))),
        vote(F.lit(False), content.rlike(r"^(?:19|20)[0-9]{2}[ -][0-9]{2,4}([ -][0-9]{2})?$")),
    ]


def _features(span: Column, before: Column) -> list[Column]:
    """Yes-or-no features of one candidate, for the classifier."""
    content = span["text"]
    digits = F.length(_digits(content))
    return [digits == 0, digits.between(7, 15), digits == 10, content.rlike("[(-]"),
            before.rlike(r"[:#] ?$"), before.rlike(rf"(?i)(?:^|[^\p{{L}}])(?:{'|'.join(CUES)})[ .:#]*$"),
            content.rlike(GIVEN), content.rlike(COMMON), (digits == 0) & before.rlike(TITLE),
            (digits == 0) & before.rlike(ARTICLE)]


def candidates(text: Column) -> Column:
    """Candidate spans with their votes and features, as short strings of digits."""
    def describe(span: Column) -> Column:
        before = span["before"]
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"),
            F.concat(*[(v + 1).cast("string") for v in _labelers(span, before)]).alias("votes"),
            F.concat(*[f.cast("int").cast("string") for f in _features(span, before)]).alias("features"))

    return F.transform(find_spans(text, CANDIDATE), describe)


class KindModel(NamedTuple):
    """Reliabilities of the labelers and weights of the span classifier, for numbers or for names."""

    personal: float  # share of candidates that are personal data
    outcomes: list[list[list[float]]]  # [labeler][truth][vote + 1]
    weights: list[float]  # the intercept, then one per feature

    def accepts(self, features: Column) -> Column:
        """Whether a candidate with these features is personal data."""
        logit = F.lit(self.weights[0])
        for i, weight in enumerate(self.weights[1:]):
            logit = logit + F.when(F.substring(features, i + 1, 1) == "1", weight).otherwise(0.0)
        return logit > 0


class SpanModel(NamedTuple):
    """One model for each kind of candidate."""

    numbers: KindModel
    names: KindModel

    def accepts(self, features: Column) -> Column:
        """Whether a candidate with these features is personal data."""
        return F.when(features.startswith("1"), self.names.accepts(features)).otherwise(self.numbers.accepts(features))


def estimate_reliability(counts: dict[str, int], rounds: int = 100,
                         selected: bool = False) -> tuple[float, list, dict[str, float]]:
    """Expectation maximisation over the number of candidates per vote pattern.

    Gives the share of personal candidates, each labeler's vote probabilities
    under both truths, and the probability that each pattern is personal.
    Labelers are expected to be right rather than wrong; this weighs as much as
    a few votes.

    ``selected`` candidates were found by the very words that labelers look for.
    An abstention then tells how a candidate was found, not whether it is
    personal, and nearly all may be personal.  So only votes count, the share stays
    at one half, and each labeler has one rate of being right for both truths.
    """
    # Start from the vote of the majority; a tie is a coin toss.
    belief = {p: (1 + p.count("2")) / (2 + p.count("2") + p.count("1")) for p in counts}
    total, share, outcomes = sum(counts.values()), 0.5, []
    for _ in range(rounds):
        if not selected:
            share = (1 + sum(n * belief[p] for p, n in counts.items())) / (2 + total)
        outcomes = []
        for labeler in range(len(next(iter(counts)))):
            tallies = [[1.0, 4.0, 1.0], [1.0, 1.0, 4.0]]
            for p, n in counts.items():
                tallies[0][int(p[labeler])] += n * (1 - belief[p])
                tallies[1][int(p[labeler])] += n * belief[p]
            if selected:
                right, wrong = tallies[0][1] + tallies[1][2], tallies[0][2] + tallies[1][1]
                tallies = [[0.0, right, wrong], [0.0, wrong, right]]
            outcomes.append([[x / sum(row) for x in row] for row in tallies])
        for p in counts:
            odds = share / (1 - share)
            for labeler, vote in enumerate(p):
                if not selected or vote != "0":
                    odds *= outcomes[labeler][1][int(vote)] / outcomes[labeler][0][int(vote)]
            belief[p] = odds / (1 + odds)
    return share, outcomes, belief


def train_span_classifier(examples: list[tuple[str, float, float]], rounds: int = 300) -> list[float]:
    """Logistic weights from (features, number of candidates, number expected to be personal)."""
    weights = [0.0] * (len(examples[0][0]) + 1)
    total = sum(n for _, n, _ in examples)
    for _ in range(rounds):
        gradient = [0.02 * w for w in weights]
        for features, n, personal in examples:
            active = [0, *[i + 1 for i, f in enumerate(features) if f == "1"]]
            guess = 1 / (1 + math.exp(-max(-35.0, min(35.0, sum(weights[i] for i in active)))))
            for i in active:
                gradient[i] += (n * guess - personal) / total
        weights = [w - 1.0 * g for w, g in zip(weights, gradient)]
    return weights


def _fit_kind(found: list, selected: bool) -> KindModel:
    if not found:
        return KindModel(0.0, [], [-1.0])
    counts: dict[str, int] = {}
    for row in found:
        counts[row["votes"]] = counts.get(row["votes"], 0) + row["count"]
    share, outcomes, belief = estimate_reliability(counts, selected=selected)
    # Among selected candidates one form can outnumber all others; each then weighs the same.
    weighted = [(r, 1.0 if selected else float(r["count"])) for r in found]
    examples = [(r["features"], n, n * belief[r["votes"]]) for r, n in weighted]
    return KindModel(share, outcomes, train_span_classifier(examples))


def fit(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Estimate the labelers and train the span classifiers on all candidates of ``docs``."""
    found = (docs.select(F.explode(candidates(F.coalesce(F.col(text_col), F.lit("")))).alias("c"))
             .groupBy("c.votes", "c.features").count().collect())  # at most 3^4 * 2^10 patterns
    names = [row for row in found if row["features"].startswith("1")]
    numbers = [row for row in found if not row["features"].startswith("1")]
    return SpanModel(_fit_kind(numbers, selected=False), _fit_kind(names, selected=True))


def with_spans(docs: DataFrame, model: SpanModel, text_col: str = "text", into: str = "personal") -> DataFrame:
    """``docs`` with column ``into``: a struct holding the spans of each kind.

    Kinds are those of ``PATTERNS`` and ``other`` for accepted candidates that
    do not overlap them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = without(docs, into).withColumn(into, F.struct(
        *[spans.alias(kind) for kind, spans in base_spans(text).items()],
        F.filter(candidates(text), lambda c: model.accepts(c["features"])).alias("other")))
    fixed = F.concat(*[F.col(f"{into}.{kind}") for kind in PATTERNS])
    other = F.col(f"{into}.other")
    return rows.withColumn(into, F.col(into).withField("other", F.when(
        (F.size(fixed) > 0) & (F.size(other) > 0), _apart(other, fixed)).otherwise(_places(other))))


def _places(spans: Column) -> Column:
    return F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end")))


def _apart(spans: Column, taken: Column) -> Column:
    """The places of those ``spans`` that overlap none that is ``taken``."""
    def marked(items: Column, is_taken: bool) -> Column:
        return F.transform(items, lambda span: F.struct(
            span["start"].alias("start"), span["end"].alias("end"), F.lit(is_taken).alias("taken")))

    def choose(line: Column) -> Column:
        last_end = running(F.transform(line, lambda s: F.when(s["taken"], s["end"]).otherwise(0)), F.greatest)
        next_start = F.reverse(running(F.reverse(F.transform(
            line, lambda s: F.when(s["taken"], s["start"]).otherwise(2**31 - 1))), F.least))
        return _let(F.struct(last_end.alias("last_end"), next_start.alias("next_start")), lambda near: F.filter(
            line, lambda s, i: ~s["taken"] & (F.get(near["last_end"], i) <= s["start"])
            & (F.get(near["next_start"], i) >= s["end"])))

    return _places(_let(F.array_sort(F.concat(marked(spans, False), marked(taken, True))), choose))


def span_list(kinds: tuple[str, ...]) -> Column:
    """The spans of ``kinds`` as text: kind:start:end, joined by commas."""
    def listed(kind: str) -> Column:
        return F.transform(f"personal.{kind}", lambda span: F.concat_ws(
            ":", F.lit(kind), span["start"].cast("string"), span["end"].cast("string")))

    return F.concat_ws(",", *map(listed, kinds))


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.

    Texts without personal data, null ones included, stay as they are.
    Overlapping spans are replaced once, by the kind of the first.
    """
    # Columns of any other name, ``personal`` too, come back as they were.
    rows = with_spans(docs, fit(docs, text_col), text_col, into="__personal_spans")
    text = F.col(text_col)

    def marked(kind: str) -> Column:
        return F.transform(f"__personal_spans.{kind}", lambda span: F.struct(
            span["start"].alias("start"), span["end"].alias("end"), F.lit(f"<{kind}>").alias("mark")))

    spans = F.array_sort(F.concat(*map(marked, (*PATTERNS, "other"))))

    def replace(found: Column, wide: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            # The mark of byte order, put first, keeps the decoder from taking one out of the text.
            return F.decode(F.concat(F.unhex(F.lit("0000FEFF")), F.substring(wide, 4 * start + 1, 4 * (end - start))),
                            "UTF-32")

        def join(reached: Column) -> Column:
            def part(span: Column, i: Column) -> Column:
                done = F.coalesce(F.get(reached, i - 1), F.lit(0))
                return F.when(span["start"] >= done, F.concat(piece(done, span["start"]), span["mark"])).otherwise("")

            return F.concat(F.array_join(F.transform(found, part), ""),
                            piece(F.element_at(reached, -1), F.floor(F.length(wide) / 4).cast("int")))

        return _let(running(F.transform(found, lambda span: span["end"]), F.greatest), join)

    # With four bytes for every character, a piece is cut out without reading the text before it.
    clean = _let(spans, lambda found: _let(F.encode(text, "UTF-32"), lambda wide: replace(found, wide)))
    return rows.withColumn(text_col, F.when(F.size(spans) > 0, clean).otherwise(text)).select(docs.columns)
