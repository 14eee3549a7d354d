"""Tests for the corpus CLI, run against the sample tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from forkline.llm.commands import COMMANDS, main
from tests.llm.corpus import make_df
from tests.support import collect_rows

OUTPUT_INVARIANTS = {
    "filter-urls": "any(verdict = 'block') AND any(verdict = 'allow')",
    "extract-text": "every(n_chars = length(text)) AND max(n_chars) > 0",
    "apply-rules": "any(kept) AND NOT any(kept AND base_failed)",
    "score-quality": "every(score BETWEEN 0 AND 1) AND count(DISTINCT predicted) = 2",
    "deduplicate": "count(DISTINCT text) = count(*) AND count(*) > 0",
    "mix": "max(epoch) = 1 AND count(DISTINCT doc_id, epoch) = count(text)",
    "shard": "count(DISTINCT shard) > 1 AND count(DISTINCT slot, shard) = count(DISTINCT slot)",
    "format-chats": "every(startswith(formatted, '<|im_start|>')) AND max(size(loss_spans)) > 0",
    "tokenize": "every(n_tokens = size(token_ids)) AND max(n_tokens) > 0",
    "find-nearest": "count(*) = 5 * count(DISTINCT query_id) AND max(rank) = 5",
}


@pytest.mark.parametrize("name", COMMANDS)
def test_each_command_writes_valid_output(spark, data_root, tmp_path, name):
    main([name, f"{data_root}/sf0.001", f"{tmp_path}/out"])
    assert (
        spark.read.parquet(f"{tmp_path}/out")
        .selectExpr(OUTPUT_INVARIANTS[name])
        .first()[0]
    )


def test_format_chats_writes_typed_parts_and_does_not_overwrite_output(spark, tmp_path):
    # This turn is synthetic test data.
    schema = "conv_id long, turn int, role string, parts array<struct<type: string, text: string, uri: string>>"
    turn = (
        1,
        0,
        "user",
        [{"type": "image", "uri": "soup.png"}, {"type": "text", "text": "What is it?"}],
    )
    make_df(spark, schema, [turn]).write.parquet(f"{tmp_path}/conversations.parquet")
    argv = ["format-chats", str(tmp_path), f"{tmp_path}/out"]
    main(argv)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(argv)
    output_df = spark.read.parquet(f"{tmp_path}/out").selectExpr(
        "formatted", "attachments[0].uri AS uri"
    )
    assert collect_rows(output_df) == [
        ("<|im_start|>user\n<|image_1|>\nWhat is it?<|im_end|>\n", "soup.png")
    ]
