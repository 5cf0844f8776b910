"""Test BPE encoding, decoding and token counting against the tokenizers library."""

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from dockhand.llm import batches, bpe, token_counts
from dockhand.llm.queries import token_counts as count_documents
from dockhand.llm.queries import token_digests
from dockhand.llm.token_counts import TokenCounter, token_count
from dockhand.llm.transducers import CHUNK_SIZE, transduce
from dockhand.llm.vocabulary import Vocabulary, load_vocabulary
from tests.llm.texts import DOCUMENT_SCHEMA, prose, with_conflicting_columns
from tests.support import sort_rows, to_sorted_rows

TEXT_FRAGMENTS = [
    *[
        "'",
        "'s",
        "'re",
        "'ll",
        "'l",
        "'v",
        "'S",
        "r",
        "e",
        "l",
        "t",
        "a",
        "the",
        "A",
        "é",
        "漢字",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "\0",
        "\N{COMBINING ACUTE ACCENT}",
    ],
    *["1", "23", "٣", "½", "😀", ".", "!!", "=", "<|endoftext|>", "<|end", "oftext|>"],
]
LONG_WORDS = [
    "x" + unit * 3001 for unit in ("a", "ab", "abc", " ", "\n", "=", "0", "ÃÂ")
]


def make_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(TEXT_FRAGMENTS, k=i % 9 * 3)) for i in range(count)]


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def counter(vocabulary) -> TokenCounter:
    return TokenCounter(vocabulary.value)


def test_ids_and_counts_match_reference_and_text_round_trips(
    evaluate, tokenizer, vocabulary
):
    texts = [None, "", prose(1, 12_000), *LONG_WORDS, *make_random_texts(3000)]
    expected = reference_token_ids(tokenizer, texts)
    ids_col = bpe.encode("text", vocabulary)
    assert evaluate(ids_col, texts) == expected
    assert evaluate(token_count("text", vocabulary), texts) == list(map(len, expected))
    assert evaluate(bpe.decode(ids_col, vocabulary), texts) == [
        text or "" for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.text(max_size=300), max_size=4))
def test_arbitrary_unicode_tokenization_matches_reference(
    tokenizer, vocabulary, counter, texts
):
    expected = reference_token_ids(tokenizer, texts)
    array = pa.array(texts, pa.string())
    assert bpe.encode_texts(array, vocabulary.value).to_pylist() == expected
    assert counter.count(array).to_pylist() == list(map(len, expected))


@pytest.mark.parametrize("seed", range(4))
def test_merges_requiring_long_lookahead_match_reference(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 60:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    vocab_tokens = dict.fromkeys(sorted(pre_tokenizers.ByteLevel.alphabet()) + tokens)
    tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(vocab_tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    vocabulary = Vocabulary(json.loads(tokenizer.to_str()))

    texts = ["".join(rng.choices("abc", k=size)) for size in range(400)]
    expected = reference_token_ids(tokenizer, texts)
    assert bpe.encode_texts(pa.array(texts), vocabulary).to_pylist() == expected
    assert TokenCounter(vocabulary).count(pa.array(texts)).to_pylist() == list(
        map(len, expected)
    )


def test_counts_are_correct_when_state_table_resets_mid_word(
    tokenizer, vocabulary, monkeypatch
):
    monkeypatch.setattr(token_counts, "_BLOCK_BYTES", 1001)
    texts = [prose(2, 100), *LONG_WORDS[:3], *make_random_texts(200)]
    counts = TokenCounter(vocabulary.value, max_rows=5).count(pa.array(texts))
    assert counts.to_pylist() == list(map(len, reference_token_ids(tokenizer, texts)))


@pytest.mark.parametrize("size", [0, 1, CHUNK_SIZE, 40 * CHUNK_SIZE + 5])
def test_transduce_is_exact_for_non_synchronizing_state_machine(size):
    def add_modulo_seven(states, symbols):
        return (states + symbols) % 7, (states + symbols) % 7

    symbols = np.random.default_rng(1).integers(0, 7, size)
    outputs, end_state = transduce(add_modulo_seven, symbols, 3)
    assert (list(outputs), end_state) == (
        list((3 + symbols.cumsum()) % 7),
        (3 + symbols.sum()) % 7,
    )


def test_decode_replaces_invalid_utf8_and_skips_unknown_ids(
    table, tokenizer, vocabulary
):
    rng = random.Random(3)
    id_lists = [
        rng.choices([*range(256), 50256, 60000], k=size % 9) for size in range(2000)
    ]
    df = table("n int, ids array<int>", *enumerate([*id_lists, None, [None, -1, 64]]))
    decoded = to_sorted_rows(df.coalesce(1).select("n", bpe.decode("ids", vocabulary)))
    expected = tokenizer.decode_batch(id_lists, skip_special_tokens=False)
    assert [text for _, text in decoded] == [*expected, "", "a"]


def test_invalid_bytes_are_read_as_replacement_characters(
    evaluate, tokenizer, vocabulary
):
    # Intentionally invalid UTF-8.
    malformed_col = F.unhex("text").cast("string")
    expected = reference_token_ids(tokenizer, ["a\N{REPLACEMENT CHARACTER}b"])
    assert evaluate(bpe.encode(malformed_col, vocabulary), ["61ff62"]) == expected


def test_iter_slices_limits_size_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    slices = batches.iter_slices(
        pa.array(["skipped", "ab", "", "cd", "a long one", "e"])[1:]
    )
    assert [chunk.to_pylist() for chunk in slices] == [
        ["ab", "", "cd"],
        ["a long one"],
        ["e"],
    ]


def test_load_vocabulary_rejects_unsupported_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level BPE"):
        load_vocabulary(spark, tokenizer_file.with_name("word_bpe_49k.json"))


def test_token_counts_and_digests_cover_every_row(spark, table, tokenizer):
    rows = [
        (1, " a" * 512),
        (1, " a" * 512),
        (1, " a" * 513),
        (None, "é"),
        (2, None),
        (3, ""),
    ]
    documents_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows))
    counts, digests = [], []
    for (doc_id, text), ids in zip(
        rows, reference_token_ids(tokenizer, [text for _, text in rows])
    ):
        payloads = np.array(ids, "<u4").tobytes(), (text or "").encode()
        counts.append((doc_id, len(payloads[1]), len(ids), len(ids) > 512))
        digests.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )

    for query, expected in ((count_documents, counts), (token_digests, digests)):
        assert to_sorted_rows(query(spark, {"documents": documents_df})) == sort_rows(
            expected
        )
        assert query(spark, {"documents": documents_df.limit(0)}).collect() == []
