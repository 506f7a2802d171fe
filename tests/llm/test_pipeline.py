"""The whole pipeline over a small corpus that the test builds."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from estatekit.llm.common import ByteEncoder, tokenizer_path
from tests.llm.test_documents import made_up


@pytest.mark.parametrize("with_ids", [True, False])
def test_no_secret_and_no_test_item_is_packed(spark, tmp_path, with_ids):
    # The password is made up for the test.
    item = made_up(30, 500)
    texts = [f"{made_up(60, i)}. {made_up(60, 100 + i)}." for i in range(12)]
    texts[3] = texts[2]
    texts[4] += " password=hunter22x and more."
    texts[5] += f" {item} and more."
    rows = [(i if with_ids else None, t, "en") for i, t in enumerate(texts)] + [(20, None, "en"), (21, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    tokens = ByteEncoder.load(tokenizer_path()).tokens
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # The last id of a document only marks its end.
    packed = [b"".join(tokens.get(i, b"") for i in np.frombuffer(p.ids, "<u4")[:-1].tolist()).decode() for p in pieces]
    clean = [t for i, t in enumerate(texts) if i not in ((3, 4, 5) if with_ids else (4, 5))]
    assert sorted(packed) == sorted([*clean, texts[4].replace("password=hunter22x", "[assign]")])
