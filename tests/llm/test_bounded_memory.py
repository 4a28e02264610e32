"""Searches whose reference data is held in parts or in bits give the same answers as plain ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import jobs
from reelhouse.llm.arrow_text import bound_batches
from reelhouse.llm.decontamination import with_leaks
from reelhouse.llm.url_filter import build_cascade
from reelhouse.llm.vector_duplicates import _link


def test_benchmark_in_parts_finds_the_same(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("leaks_0", F.lit("kept"))
    benchmark = spark.read.parquet(f"{sf01}/benchmark.parquet")

    def found(**options):
        rows = with_leaks(docs, benchmark, **options).select("doc_id", "leaks_0", F.explode("leaks.item_id")).collect()
        return sorted(tuple(r) for r in rows)

    words = benchmark.agg(F.sum(F.octet_length("text"))).first()[0]
    whole = found()
    assert whole and whole == found(words_per_pass=words // 4)


def test_seed_shared_by_many_items(spark):
    """Made-up items that begin alike: only the one that the document holds is reported."""
    start = "the quick brown fox jumps"
    items = [(i, f"{start} " + " ".join(f"w{i}x{j}" for j in range(20))) for i in range(300)]
    docs = spark.createDataFrame([(1, f"{start} and rests"), (2, f"so {items[7][1]} ends")], "doc_id int, text string")
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in with_leaks(docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert got == {1: [], 2: [7]}


def test_cascade_is_exact_and_grows_with_the_rules(spark):
    listed = spark.range(50).select(F.concat(F.lit("k"), "id").alias("key"))
    sizes = []
    for n in (2_000, 200_000):
        universe = spark.range(n).select(F.concat(F.lit("k"), "id").alias("key"))
        cascade = build_cascade(listed, universe, n)
        assert [i for i in range(n) if f"k{i}" in cascade] == list(range(50))
        sizes.append(sum(len(level.words) for level in cascade.levels))
    assert sizes[1] <= 4 * sizes[0]
    nothing = build_cascade(listed.limit(0), listed, 50)
    assert "k1" not in nothing


def test_registered_url_rules_on_all_pages(spark, sf01):
    def expected(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in jobs.URL_RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf01}/pages.parquet").select("page_id", "url").collect()}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.page_url_verdicts(spark, sf01).collect()}
    assert got == {k: expected(u) for k, u in urls.items()}


@pytest.mark.parametrize("blocks", [(0, 0), (0, 1)])
def test_links_count_once_over_tables(blocks):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 8))
    vectors = centres[rng.integers(0, 40, 600)] + rng.normal(scale=0.1, size=(600, 8))
    buckets, times = rng.integers(0, 3, (600, 4)), rng.integers(1, 4, 600)
    block = rng.integers(0, 2, 600) if blocks[1] else np.zeros(600, int)
    rows = pd.DataFrame({"key": [f"v{i:03}" for i in range(600)], "vector": list(vectors), "buckets": list(buckets),
                         "times": times, "block": block, "table": 2, "low": blocks[0], "high": blocks[1]})
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = {}
    for i in range(600):
        near = np.flatnonzero(unit @ unit[i] >= 0.9)
        want[f"v{i:03}"] = sum(int(times[j]) for j in near if j != i and (buckets[i, :2] != buckets[j, :2]).all()
                               and (blocks == (0, 0) or block[i] != block[j]))
    got = _link(0.9)(rows)
    assert dict(zip(got["key"], got["links"])) == {k: want[k] for k in got["key"]} and len(got) > 500


def test_batches_of_long_texts_stay_small(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.unset(setting)
    try:
        bound_batches(spark)
        texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("word "), 100_000).alias("text"))

        def measure(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

        sizes = [r["size"] for r in texts.mapInArrow(measure, "size bigint").collect()]
        assert sum(sizes) >= 20_000_000 and max(sizes) < 6_000_000
    finally:
        if before is not None:
            spark.conf.set(setting, before)
