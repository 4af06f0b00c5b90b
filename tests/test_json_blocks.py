"""Loading JSON blocks: whole lines only, damaged ones aside, every file once (all blocks are made up)."""

from __future__ import annotations

import json

from ledgerlens.streaming import json_blocks

BLOCK = {
    "block_num": 7,
    "feed": "feed-a",
    "landed_at": "2024-01-01T00:00:05.123456Z",
    "block_id": "00000007",
    "previous": "00000006",
    "timestamp": "2024-01-01T00:00:03",
    "witness": " Ümlaut  ",
    "transactions": [
        {
            "ref_block_num": 7,
            "block_num": 7,
            "transaction_id": "t",
            "operations": [{"kind": "vote", "id": None, "json": '{"a": [1, 2]}', "required_auths": [], "required_posting_auths": ["x"]}],
        }
    ],
}


def _load(spark, root):
    lines = json_blocks.json_lines_stream(spark, f"{root}/landing", max_files_per_trigger=1)
    query = json_blocks.start_json_load(lines, f"{root}/blocks", f"{root}/damaged", f"{root}/checkpoint")
    query.awaitTermination()
    assert query.exception() is None
    return json_blocks.read_loaded_blocks(spark, f"{root}/blocks").collect()


def test_whole_lines_load_once_and_damaged_ones_are_kept(spark, tmp_path):
    whole = json.dumps(BLOCK, ensure_ascii=False)
    damaged = [
        whole[: len(whole) // 2],  # deliberately corrupted lines
        whole[:-1],
        whole + whole,
        whole + " x",
        '{"block_num": 8, "feed": 5, "transactions": "none"}',
        '{"block_num": "nine"}',
        "[]",
        "null",
        "{}",
        "not json",
    ]
    landing = tmp_path / "landing"
    landing.mkdir()
    extra = json.dumps({**BLOCK, "unknown": {"deep": [1]}, "transactions": [], "witness": None})
    (landing / "one.json").write_text("\n".join([whole, *damaged, extra, whole]) + "\n\n", encoding="utf-8")
    loaded = _load(spark, tmp_path)
    assert len(loaded) == 3
    full = next(r for r in loaded if r["transactions"]).asDict(recursive=True)
    assert full["witness"] == " Ümlaut  " and full["timestamp"] == "2024-01-01T00:00:03"
    assert full["transactions"] == BLOCK["transactions"] and full["landed_at"].microsecond == 123456
    aside = json_blocks.read_damaged_lines(spark, f"{tmp_path}/damaged").collect()
    assert sorted(r["line"] for r in aside) == sorted(damaged)
    assert {r["file"].rsplit("/", 1)[1] for r in aside} == {"one.json"}

    assert len(_load(spark, tmp_path)) == 3
    (landing / "two.json").write_text(whole, encoding="utf-8")
    assert len(_load(spark, tmp_path)) == 4


def test_micro_batch_that_runs_again_stores_nothing_twice(spark, tmp_path):
    batch = spark.createDataFrame([(json.dumps(BLOCK), "f"), ("{", "f")], "line string, file string")
    for _ in range(2):
        json_blocks.load_batch(batch, 0, f"{tmp_path}/blocks", f"{tmp_path}/damaged")
    assert json_blocks.read_loaded_blocks(spark, f"{tmp_path}/blocks").count() == 1
    assert json_blocks.read_damaged_lines(spark, f"{tmp_path}/damaged").count() == 1
