import random
import time

import pytest

from civicflow.llm import license_scan as scan

INDEX = scan.TemplateIndex(scan.ordered_templates({}))


def labels(text: str) -> dict[str, float]:
    words = scan.words_of(text)
    return INDEX.matches(words, b" " + b" ".join(words) + b" ")


def every_block(words: list[bytes], templates: list[scan.Template]) -> dict[str, float]:
    """Compares each block with each template."""
    best: dict[str, float] = {}
    for template in templates:
        for start in range(max(1, len(words) - scan.BLOCK_WORDS + 1)):
            block = words[start:start + scan.BLOCK_WORDS]
            shared = len(set(block) & set(template.words))
            tells = template.telling is None or any(
                template.telling.match(b" " + b" ".join(words[i:i + 20]) + b" ", 1)
                for i in range(start, start + len(block)))
            if shared >= template.needed and tells:
                best[template.label] = max(best.get(template.label, 0), shared / len(template.words))
    return best


@pytest.mark.parametrize("seed", range(12))
def test_matches_equal_comparing_every_block(seed):
    # Made-up texts: notices, whole or with words lost and filler put in, between other words.
    rng = random.Random(seed)
    words: list[bytes] = []
    for notice in rng.sample(scan.NOTICES, 4):
        words += rng.choices([b"the", b"of", b"filler", b"license", b"version", b"2"], k=rng.randrange(130))
        for word in scan.words_of(notice.text):
            words += [word] * (rng.random() > 0.08) + [b"filler"] * rng.choice([0, 0, 0, 1, 9])
    line = b" " + b" ".join(words) + b" "
    rarity = {w: rng.randrange(50) for w in INDEX.vocabulary}
    templates = scan.ordered_templates(rarity)
    assert scan.TemplateIndex(templates).matches(words, line) == every_block(words, templates)


@pytest.mark.parametrize("text, expected", [
    ("Released under the GNU General Public License version 2.", {"gpl-2"}),
    ("Released under the GNU General Public License, version 3", {"gpl-3"}),
    ("GNU Lesser General Public License, version 2.1", {"lgpl-2.1"}),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"cc-by"}),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
     {"cc-by-nc-nd"}),
    ("This work is licensed under a Creative Commons Attribution-Share Alike 3.0 License", {"cc-by-sa"}),
    ("Version 2 of the general terms is a public notice under no license", set()),
])
def test_versions_and_variants_have_their_own_labels(text, expected):
    assert set(labels(text)) == expected


def test_every_notice_is_found_by_its_own_text():
    for notice in scan.NOTICES:
        assert labels(notice.text).get(notice.label) == 1.0


@pytest.mark.parametrize("shift", range(0, 96, 5))
def test_blocks_may_start_at_any_word(shift):
    template = next(t for t in scan.ordered_templates({}) if t.label == "mit")
    # The needed words, spread over exactly one block: only the block that starts at the first of them holds all.
    held, block = template.words[:template.needed], [b"filler"] * scan.BLOCK_WORDS
    block[:len(held) - 1], block[-1] = held[:-1], held[-1]
    text = b" ".join([b"filler"] * (100 + shift) + block + [b"filler"] * 200).decode()
    assert labels(text)["mit"] == template.needed / len(template.words)
    longer = b" ".join([b"filler"] * (100 + shift) + block[:-1] + [b"filler"] + block[-1:]).decode()
    assert "mit" not in labels(longer)


def test_time_grows_with_the_number_of_phrases():
    def seconds(phrases: int) -> float:
        line = b" " + b"apache license version 2 " * phrases
        begun = time.process_time()
        assert [n for n, _ in scan.phrase_places(line)] == list(range(0, 4 * phrases, 4))
        return time.process_time() - begun

    assert seconds(80_000) < 12 * max(seconds(20_000), 0.01)
