"""Stages of the corpus pipeline on made-up texts."""

from __future__ import annotations

import corpus_pipeline


def test_of_exact_copies_one_whole_text_is_left(spark):
    story = "\n".join(f"This is line number {i} of a story told several times." for i in range(8))
    own = "A line that no other text has, long enough to count."
    texts = [story, story, story, f"{story}\n{own}", own.upper(), "short", "", None]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.remove_shared_lines(spark, docs, "")
    assert kept.schema == docs.schema or kept.columns == docs.columns
    kept = corpus_pipeline.keep_one_of_near_copies(spark, kept, "")
    got = {r.doc_id: (r.text, r.n_chars) for r in kept.collect()}
    whole = f"{story}\n{own}"
    assert got == {3: (whole, len(whole)), 4: (own.upper(), len(own)), 5: ("short", 5), 6: ("", 0), 7: (None, None)}
