"""Test BPE encoding and decoding against the tokenizers library."""

from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citemill.llm import bpe
from citemill.llm.merges import MergeTable
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

VOCABULARY_CLASSES = {
    "byte_bpe_50k.json": bpe.ReversibleVocabulary,
    "word_bpe_49k.json": bpe.WordVocabulary,
}
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "a",
    "aa",
    "J\u030c",
    "Σ",
    "1",
    "!",
    "\x85",
    "\u00a0",
]
EDGE_CASE_STRINGS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"]


def load(name):
    path = bpe.vocabulary_path(name)
    return VOCABULARY_CLASSES[name](path), Tokenizer.from_file(str(path))


@pytest.fixture(scope="module", params=VOCABULARY_CLASSES)
def both(request):
    return load(request.param)


def assert_same_ids(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    encoded = vocabulary.encode_texts(pa.array(texts, pa.string()))
    actual = [
        ids[a:b].tolist() for _, ids, offsets in encoded for a, b in pairwise(offsets)
    ]
    assert actual == [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)).map("".join)
    )
)
def test_encodes_arbitrary_text(both, texts):
    assert_same_ids(both, texts)


def test_encodes_whitespace_around_punctuation_special_tokens_and_text_boundaries(both):
    parts = [" ", "\n", "\u3000", "é", ".", "'s", "<|endoftext|>", "<|endof", "text|>"]
    assert_same_ids(
        both, ["".join(combination) for combination in product(parts, repeat=4)]
    )


def test_encodes_all_characters_in_first_two_unicode_planes(both):
    chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["a".join(chars[i : i + 8]) for i in range(0, len(chars), 8)]
    assert_same_ids(
        both, texts + [f"a{char}1{char}!{char} " for char in chars[:0x3100]]
    )


def test_encodes_long_words_with_small_batch_sizes(both, monkeypatch):
    monkeypatch.setattr(bpe, "_MERGED_WORDS", 100)
    monkeypatch.setattr(bpe, "_GATHERED_BYTES", 500)
    monkeypatch.setattr(bpe, "_NUMBERED_BYTES", 2000)
    long_words = [
        "a" * 100_001,
        "ab" * 999,
        " " * 999 + "x",
        generate_text(0, 2000).replace(" ", ""),
    ]
    assert_same_ids(
        both,
        [*long_words, *[generate_text(n % 5, 40) + "<|endoftext|>" for n in range(20)]],
    )


def test_columns_are_encoded_and_decoded(spark):
    vocabulary, reference = load("byte_bpe_50k.json")
    df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, generate_text(0, 30_000) + "<|endoftext|>!")]
    )
    encoded_df = df.withColumn("ids", bpe.encode("text", vocabulary))
    for row in encoded_df.withColumn(
        "decoded", bpe.decode("ids", vocabulary)
    ).collect():
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert (
        make_documents_df(spark, [])
        .select(bpe.encode_and_decode("text", vocabulary))
        .collect()
        == []
    )


def test_decodes_arbitrary_and_invalid_token_ids():
    vocabulary, reference = load("byte_bpe_50k.json")
    id_lists = [[*range(start, start + 7)] for start in range(0, 50_300, 7)]
    expected = reference.decode_batch(id_lists, skip_special_tokens=False)
    assert vocabulary.decode_lists(pa.array(id_lists)).to_pylist() == expected
    assert vocabulary.decode_lists(pa.array([None, [None, -5, 0]])).to_pylist() == [
        "",
        "!",
    ]


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError):
        bpe.ReversibleVocabulary(bpe.vocabulary_path("word_bpe_49k.json"))
    with pytest.raises(ValueError):
        MergeTable.of([("ab", "a"), ("a", "b")], {"a": 0, "b": 1, "ab": 2, "aba": 3})
