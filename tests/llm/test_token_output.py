"""Tests for reading and writing bit-packed token files."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airtally.llm import inputs, queries, token_output
from airtally.llm.common.staging import stored
from airtally.llm.text_encoder import TextEncoder
from airtally.llm.token_files import (
    TokenFile,
    TokenFileWriter,
    required_bit_width,
    pack_ids,
    unpack_ids,
)
from airtally.llm.token_output import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import fail_first_attempt, sample_dir


def reference_encode(tokenizer_name: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(inputs.tokenizer_file(tokenizer_name))
    result, offset = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        result.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return result


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_ids_as_single_little_endian_integer(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(1 << bits, size=20), (1 << bits) - 1
    )
    packed = pack_ids(ids, bits)
    assert packed == sum(int(i) << bits * pos for pos, i in enumerate(ids)).to_bytes(
        3 * bits, "little"
    )
    assert unpack_ids(packed, bits).tolist() == [*ids, 0, 0, 0]


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [required_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack_ids(np.array([8]), 3)


def test_random_access_across_blocks():
    ids = np.arange(100) * 300
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink, bits=15, block_ids=16)
    writer.add(pa.array([None, -4]), np.array([3, 30]), ids[:33])
    writer.add(pa.array([2**60 + 1]), np.array([67]), ids[33:])
    writer.finish()
    content = sink.getvalue()
    file = TokenFile(pa.BufferReader(content))
    assert all(
        (file.read(start, end) == ids[start:end]).all()
        for end in range(101)
        for start in range(end)
    )
    assert file.doc_ids.to_pylist() == [None, -4, 2**60 + 1]
    assert file.document(-4).tolist() == ids[3:33].tolist()
    with pytest.raises(KeyError):
        file.document(0)
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(content[:-1]))


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(inputs.tokenizer_file(queries.WORD_TOKENIZER)).read_text()
    return TextEncoder(tokenizer_json, end_id=2), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aAsZßÉéÿµ .,!'\n1\u0301") | st.text(), min_size=1))
def test_encoder_fast_paths_match_reference_tokenizer(encoders, texts):
    expected = [
        [*encoders[1].encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    lengths, ids = encoders[0].encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_files_match_tokenizer_output(strained, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "It 's ΟΔΟΣ ́x<|endoftext|>y \x1c\x85 12.5",
        make_prose(60_000, 1),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, "one"),
        (3, "another"),
        (-9, "first"),
    ]
    rows += [(1000 - i, make_prose(i, i)) for i in range(200)]
    documents_df = with_conflicting_columns(make_documents(strained, rows))
    output_dir = tmp_path / "token files"
    write_token_files(
        documents_df,
        str(output_dir),
        inputs.tokenizer_file(name),
        end_id=2,
        ids_per_file=5000,
    )
    (output_dir / "tokens-000000-0000-lost-attempt.bin").write_bytes(b"cut off")
    assert sorted_rows(read_token_files(strained, str(output_dir))) == sorted_rows(
        reference_encode(name, rows)
    )
    assert len(list(output_dir.glob("*.bin"))) > 8
    with pytest.raises(FileExistsError):
        write_token_files(
            documents_df, str(output_dir), inputs.tokenizer_file(name), end_id=2
        )


def test_packed_tokens_query_matches_reference_on_sample_corpus(spark):
    data_dir = sample_dir("sf0.001")
    expected = reference_encode(
        queries.WORD_TOKENIZER,
        sorted_rows(inputs.read_corpus(spark, data_dir), "doc_id", "text"),
    )
    checksum_rows = [(*row[:3], zlib.crc32(row[3])) for row in expected]
    assert sorted_rows(queries.packed_tokens(spark, data_dir)) == sorted_rows(
        checksum_rows
    )


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        make_documents(spark, []),
        str(tmp_path),
        inputs.tokenizer_file(queries.WORD_TOKENIZER),
        2,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_reader_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        token_output, "stored", lambda files_df: stored(fail_first_attempt(files_df))
    )
    rows = [(doc_id, make_prose(30, doc_id)) for doc_id in range(9)]
    write_token_files(
        make_documents(spark, rows),
        str(tmp_path),
        inputs.tokenizer_file(queries.WORD_TOKENIZER),
        2,
    )
    assert (
        len(list(tmp_path.glob("*.bin")))
        == 2 * spark.read.parquet(f"{tmp_path}/manifest").count()
    )
    assert sorted_rows(read_token_files(spark, str(tmp_path))) == sorted_rows(
        reference_encode(queries.WORD_TOKENIZER, rows)
    )
