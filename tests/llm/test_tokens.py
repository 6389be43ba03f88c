"""Compare the caching encoder with the tokenizers library's encoding of whole texts. All texts are synthetic."""

import json
import random

import pyarrow as pa
import pytest

from meterwash.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from meterwash.llm.tokens import Encoder, Vocabulary
from tests.llm.support import reference_token_ids

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000.,'!<|>-×",
    *(
        "  ",
        " the",
        "a",
        "Zebra",
        "'s",
        "'ll",
        "12",
        "é",
        "e\u0301",
        "\u0301",
        "ΟΔΟΣ",
        "İ",
        "字",
        "क",
        "😀",
        "\0",
        "...",
    ),
    "<|endoftext|>",
]


def encode_to_lists(
    encoder: Encoder, texts: pa.Array, end_id: int | None = None
) -> list[list[int]]:
    ids, offsets = encoder.encode(texts, end_id)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@pytest.mark.parametrize(
    "memo_bytes", [1 << 24, 2000], ids=["ample memo", "overflowing memo"]
)
def test_fragment_encoding_matches_whole_text_encoding(name, memo_bytes):
    vocabulary = Vocabulary.load(name)
    rng = random.Random(2)
    texts = [
        None,
        "",
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(3000)
        ),
    ]
    encoder = Encoder(vocabulary.definition, memo_bytes)
    column = pa.array(texts)
    actual = [
        ids
        for start in range(0, len(texts), 400)
        for ids in encode_to_lists(encoder, column[start : start + 400])
    ]
    assert actual == reference_token_ids(vocabulary, texts)


def test_encodes_batches_without_text():
    encoder = Vocabulary.load(BYTE_VOCABULARY).encoder()
    assert encode_to_lists(encoder, pa.array([None, ""]), end_id=7) == [[7], [7]]
    assert encode_to_lists(encoder, pa.array([], pa.utf8()), end_id=7) == []


def test_custom_pre_tokenizer_falls_back_to_whole_text_encoding():
    definition = json.loads(Vocabulary.load(BYTE_VOCABULARY).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    edited = Vocabulary("byte_bpe_50k", json.dumps(definition))
    texts = ["one, two.\nthree"]
    assert encode_to_lists(
        Encoder(edited.definition), pa.array(texts)
    ) == reference_token_ids(edited, texts)
    assert edited.version != Vocabulary.load(BYTE_VOCABULARY).version
