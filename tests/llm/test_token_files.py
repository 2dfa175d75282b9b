import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from stationlens.llm import queries
from stationlens.llm.elias_fano import EliasFano, encode_ascending
from stationlens.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from stationlens.llm.tokenizing import Encoder
from tests import support
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    sample,
    tokenizer_path,
)

FRAGMENTS = [*"  \n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000.,!?;:'-<1aZéßÉ×İΣ\u0301世😀"]
FRAGMENTS += ["'s", "'LL", "word", "<|endoftext|>"]


@cache
def encoder_and_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return Encoder(tokenizer.to_str(), memory_bytes=5000), tokenizer


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(name, texts):
    encoder, tokenizer = encoder_and_tokenizer(name)
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert encoder.cuts_texts
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=600).map(sorted)
)
def test_elias_fano_round_trip(values):
    encoded = EliasFano(encode_ascending(np.array(values, np.uint64)))
    assert (
        len(encoded) == len(values)
        and encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    )


def test_elias_fano_size_is_near_optimal():
    offsets = np.random.default_rng(0).integers(1, 2000, 50_000).cumsum()
    encoded = encode_ascending(offsets)
    assert 8 * len(encoded) / len(offsets) < 2.4 + np.log2(offsets[-1] / len(offsets))
    assert np.array_equal(EliasFano(encoded).select(np.arange(len(offsets))), offsets)


def test_files_contain_all_rows_sorted_by_id(spark, tmp_path):
    data = (
        [(3 * n, random_text(n, n % 7)) for n in range(9000)][::-1]
        + edge_case_rows()
        + [(-(2**63), "low"), (2**63 - 1, "high")]
    )
    tokenizer = encoder_and_tokenizer("byte_bpe_50k")[1]
    sorted_rows = sorted(
        data, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    )
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in sorted_rows
    ]

    with support.settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 2},
    ):
        write_token_files(
            documents(spark, data),
            str(tmp_path),
            tokenizer_path("byte_bpe_50k"),
            end_id=2,
        )
    first_file, _ = sorted(tmp_path.glob("*.tokens"))
    # Simulate the partial file a task leaves behind when its executor is lost.
    (tmp_path / "part-000000-lost.tokens").write_bytes(b"cut off" * 9)
    result = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    starts = accumulate(map(len, ids), initial=0)
    assert [row[:3] for row in result] == list(
        zip([doc_id for doc_id, _ in sorted_rows], starts, map(len, ids))
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in result] == ids
    assert TokenFileReader(pa.memory_map(str(first_file)))[100].tolist() == ids[100]
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.memory_map(str(tmp_path / "part-000000-lost.tokens")))


@pytest.mark.parametrize("hot_id", [None, 5])
def test_hot_key_rows_are_partitioned_across_files_in_order(spark, tmp_path, hot_id):
    texts = sorted(
        (f"{'aé世'[n % 3]} {random_text(n % 50, 15)} {n}" for n in range(400)),
        key=str.encode,
    )
    with support.settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 4},
    ):
        docs = documents(spark, [(hot_id, text) for text in texts])
        write_token_files(docs, str(tmp_path), tokenizer_path("byte_bpe_50k"), end_id=2)
    assert len(list(tmp_path.glob("*.tokens"))) == 4
    result = read_token_files(spark, str(tmp_path))
    tokenizer = encoder_and_tokenizer("byte_bpe_50k")[1]
    stored_ids = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in result.orderBy("start").collect()
    ]
    assert stored_ids == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]


def test_word_level_tokenizer_with_ids_above_uint16(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 70_000}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("/")
    tokenizer.save(str(tmp_path / "phrases.json"))
    write_token_files(
        documents(spark, [(1, "a b/c")]),
        str(tmp_path),
        str(tmp_path / "phrases.json"),
        end_id=5,
    )
    assert np.frombuffer(
        read_token_files(spark, str(tmp_path)).first().ids, "<u4"
    ).tolist() == [70_000, 0, 5]


def test_sample_checksums(spark):
    tokenizer = encoder_and_tokenizer("byte_bpe_50k")[1]
    ids = {
        row["doc_id"]: [*tokenizer.encode(row["text"]).ids, 2]
        for row in sample("documents")
    }
    result = queries.token_output(spark, support.sample_folder("sf0.001")).collect()
    assert {row.doc_id: row.ids_crc32 for row in result} == {
        n: zlib.crc32(np.array(ids[n], "<u4")) for n in ids
    }


def test_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path("byte_bpe_50k"), end_id=2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
