import hashlib
import json
import os
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from postlake.llm import bpe
from postlake.llm.queries import token_round_trips
from postlake.llm.tables import default_tokenizer_path
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_dataset_path, read_table_rows


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(default_tokenizer_path())


@pytest.fixture(scope="module")
def table(vocabulary):
    return bpe.PrefixTable(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_path())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.one_of(
        st.text(alphabet, max_size=60)
        for alphabet in ("ab", "ethin", "=-*.", "01", "é中")
    )
)
def test_prefix_table_encoding_matches_reference_tokenizer(table, library, piece):
    assert (
        list(table.encode(piece)) == library.encode(piece, add_special_tokens=False).ids
    )


def test_edge_case_texts_match_reference_ids_and_round_trip(spark, vocabulary, library):
    characters = [
        chr(n) for n in range(0, sys.maxunicode, 11) if not 0xD800 <= n < 0xE000
    ]
    texts = [
        None,
        "",
        " ",
        "it's  they'LL \t\n\n  we've\r\n\x1c\x85\xa0 x ",
        "a<|endoftext|> b <|endoftext|><|endoftext|<|endoftext|>",
        "\0\N{GRINNING FACE} 中文 ٣٤ e\N{COMBINING ACUTE ACCENT}",
        "a" * 200_000,
        generate_text("long", 30_000),
        "".join(f"a{character}'s1{character}" for character in characters),
        " ",
    ]
    encoded_df = create_documents_df(spark, enumerate(texts)).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    for row in encoded_df.withColumn(
        "back", bpe.decode(col("ids"), vocabulary)
    ).collect():
        assert (
            row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        ), row.doc_id
        assert row.back == (row.text or "")


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary, library):
    truncated_ids = library.encode("\N{GRINNING FACE}").ids[:1]
    id_lists = [[], truncated_ids, [50256, 999_999, 64], list(range(300))]
    df = spark.createDataFrame(
        list(zip([*id_lists, None, [None, -1]])), "ids array<int>"
    )
    decoded = [
        row[0] for row in df.coalesce(1).select(bpe.decode("ids", vocabulary)).collect()
    ]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
    ]


def test_round_trip_query_digests_match_reference_tokenizer(spark, library):
    actual = {
        row.doc_id: row[1:]
        for row in token_round_trips(spark, get_dataset_path("sf0.01")).collect()
    }
    for row in read_table_rows(get_dataset_path("sf0.01"), "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert actual[row["doc_id"]] == (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(decoded),
        )


def test_never_emits_token_unreachable_by_merges(tmp_path):
    tokenizer_config = json.loads(
        Tokenizer.from_file(default_tokenizer_path()).to_str()
    )
    tokenizer_config["added_tokens"] = []
    tokenizer_config["model"]["vocab"] = {
        "a": 0,
        "b": 1,
        "c": 2,
        "bc": 3,
        "ab": 4,
        "abc": 5,
    }
    tokenizer_config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    (tmp_path / "tiny.json").write_text(json.dumps(tokenizer_config))
    table = bpe.PrefixTable(bpe.read_vocabulary(tmp_path / "tiny.json"))
    assert list(table.encode("abc")) == [0, 3]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trip_preserves_other_columns_and_handles_empty_input(spark, vocabulary):
    df = with_conflicting_columns(
        create_documents_df(spark, [(None, None), (1, "a")]), "token_ids"
    )
    actual = bpe.with_round_trip(df, vocabulary).collect()
    assert [(row.token_ids, row.decoded_text) for row in actual] == [
        ([], ""),
        ([64], "a"),
    ]
    assert_conflicting_columns_preserved(actual)
    assert not bpe.with_round_trip(create_documents_df(spark, []), vocabulary).collect()
