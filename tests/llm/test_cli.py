"""End-to-end CLI tests, from a synthetic crawl through token encoding and decoding."""

import pytest

from postlake.llm.cli import main
from postlake.llm.url_rules import BLOCK, create_rule_table
from tests.llm.corpus import generate_text
from tests.llm.test_archives import serialize_warc_record, make_warc_response
from tests.support import assert_same_rows, get_dataset_path, read_table_rows


def run(command, input_path, output_dir):
    output_path = output_dir / command.split()[0]
    main([*command.split(), "--input", str(input_path), "--output", str(output_path)])
    return str(output_path)


def test_commands_chain_end_to_end(spark, tmp_path):
    texts = [generate_text(i, 40) for i in range(4)]
    pages = (f"<nav>Menu</nav><article><p>{text}</article>".encode() for text in texts)
    archive = tmp_path / "crawl.warc"
    archive.write_bytes(
        b"".join(
            serialize_warc_record(*make_warc_response(*page))
            for page in enumerate(pages)
        )
    )
    create_rule_table(spark, [(BLOCK, "a.example", "/1")]).write.parquet(
        f"{tmp_path}/rules"
    )
    spark.sql(f"SELECT 1 AS item_id, '{texts[2]}' AS text").write.parquet(
        f"{tmp_path}/items"
    )

    current_path = archive
    for command in (
        "unpack",
        f"filter-urls --rules {tmp_path}/rules",
        "extract",
        "dedup-lines --id-column record_id",
        "dedup-texts --id-column record_id",
        f"decontaminate --benchmark {tmp_path}/items",
        "encode",
        "decode",
    ):
        current_path = run(command, current_path, tmp_path)
    expected = [(f"<urn:example:{i}>", texts[i]) for i in (0, 3)]
    assert_same_rows(
        spark.read.parquet(current_path).select("record_id", "text"), expected
    )

    run("derive", archive, tmp_path)
    assert list(tmp_path.glob("derive/conversion/*.warc.gz"))


@pytest.mark.parametrize(
    ("command", "added"),
    [
        ("fingerprint", "fingerprint"),
        ("keep-languages --examples {data}/documents.parquet", "lang_pred"),
        ("score-toxicity --labels {data}/labels.parquet", "toxicity"),
    ],
)
def test_command_adds_output_column(spark, tmp_path, command, added):
    data_dir = get_dataset_path("sf0.001")
    output_path = run(
        command.format(data=data_dir), f"{data_dir}/documents.parquet", tmp_path
    )
    non_null_df = spark.read.parquet(output_path).dropna(subset=[added])
    assert non_null_df.count() > 0.95 * len(read_table_rows(data_dir, "documents"))
