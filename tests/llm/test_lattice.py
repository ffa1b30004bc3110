"""The lattice sums over all segmentations; corpus counts match brute force."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from dyad.llm import lattice


def test_sum_over_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab", "c", *[f"<0x{byte:02X}>" for byte in range(256)]]
    model = lattice.SubwordLattice(pieces, np.arange(len(pieces)), 3)
    p = lambda piece: (pieces.index(piece) + 1) / (sum(range(len(pieces))) + 3 + len(pieces) + 1)
    ways = p("▁ab") * p("c") + p("▁a") * p("b") * p("c") + p("▁") * (p("ab") + p("a") * p("b")) * p("c")
    assert math.isclose(model.log_probability("abc"), math.log(ways))
    assert math.isclose(model.log_probability("é"), math.log(p("▁") * p("<0xC3>") * p("<0xA9>")))


def test_base_scores_match_brute_force(spark):
    texts = {1: "The cat\tsat", 2: "the DOG", 3: None, 4: "new words", 5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r["doc_id"]: r for r in lattice.score_documents(docs, F.col("doc_id") != 4, vocabulary).collect()}
    counts = {"the": 2, "cat": 1, "sat": 1, "dog": 1, None: 4}
    for doc_id, text in texts.items():
        tokens = [*(text or "").lower().split(), None]
        row = found[doc_id]
        assert math.isclose(row["base_score"], sum(math.log10((counts.get(t, 0) + 1) / (9 + 5 + 1)) for t in tokens))
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), 9)
        assert row["score"] < 0
