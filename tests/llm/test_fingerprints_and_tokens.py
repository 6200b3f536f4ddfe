"""Signatures after long runs of anchors, and token ids of tokenizers that do and do not work word by word."""

import os
import random

import pytest
from tokenizers import Tokenizer

from costlens.llm import spotsigs, token_shards


def test_runs_of_anchors_of_any_length_are_stepped_over(spark):
    texts = [f"{'of the ' * n}old house und {'der ' * n}garden {end}" for n in (1, 30, 20_000) for end in ("wall", "door")]
    rows = spotsigs.sign(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    signatures = [set(row.signatures) for row in rows]
    for a, b in zip(signatures[::2], signatures[1::2]):
        # The text's start and both runs open a signature; the changed last word is in one of them.
        assert len(a) <= 4 and a != b and a & b
    assert len({row.signatures[0] for row in rows}) > 1


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_ids_equal_those_of_whole_texts(name, by_word):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, pick = Tokenizer.from_file(file), random.Random(1)
    assert token_shards._tokenizer(file).by_word == by_word
    texts = ["".join(pick.choices("aBcé |.,'sσΣ\n\t12<|endof>́ßİ-你#", k=pick.randrange(60))) for _ in range(3000)]
    texts += ["", "<|endoftext|> A", "wort " * 50_000]
    for text, ids in zip(texts, token_shards.encode(texts, file), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
