import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import components as cc
from tessera.operators import models
from tessera.plans import analysis_jobs, text_sql

from conftest import assert_same_rows


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("shape", ["chain", "random", "star"])
def test_components_match_union_find(spark, shape):
    rng = random.Random(4)
    nodes = [f"n{i:03d}" for i in range(60)]
    if shape == "chain":
        order = nodes[:]
        rng.shuffle(order)
        edges = list(zip(order[:40], order[1:41]))
    elif shape == "star":
        edges = [("n059", n) for n in nodes[10:50]]
    else:
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.component_size) for r in cc.connected_components(nd, ed).collect()}
    assert got == _union_find(nodes, edges)


def test_kmeans_recovers_separated_groups(spark):
    # Made-up postings: three groups of documents, each using its own terms.
    rows = []
    for g in range(3):
        for d in range(6):
            for t in range(4):
                rows.append((f"t{g}_{t}", f"g{g}d{d}", 0.1 + 0.01 * ((d + t) % 3)))
    post = spark.createDataFrame(rows, "term string, doc_id string, weight double")
    vocab = post.select("term").distinct()
    docs = post.select("doc_id").union(spark.createDataFrame([("without terms",)], "doc_id string"))
    got = {r.doc_id: r.cluster for r in models.kmeans_clusters(models.tf_vectors(post, vocab, docs), k=3).collect()}
    assert got.pop("without terms") is not None
    for g in range(3):
        assert len({got[f"g{g}d{d}"] for d in range(6)}) == 1
    assert len(set(got.values())) == 3


def test_delay_model_beats_base_rate_on_held_out_flights(spark):
    # Made-up flights: carrier AA departs late in the evening, the rest mostly on time.
    rng = random.Random(9)
    rows = []
    for i in range(4000):
        carrier = rng.choice(["AA", "BB", "CC"])
        hour = rng.choice([6, 9, 18, 21])
        late = rng.random() < (0.85 if (carrier == "AA" and hour >= 18) else 0.1)
        fields = ["2007", str(rng.randint(1, 12)), "1", "1", "0", f"{hour}05", "0", "0", carrier, "1", "N1",
                  "0", "0", "0", "0", "12" if late else "-3", rng.choice(["XAA", "XBB"])]
        rows.append(("f.csv", i, ",".join(fields + ["x"] * 12)))
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    flights = models.flight_features(lines)
    train, test = flights.where("line_no < 3000"), flights.where("line_no >= 3000")
    scored = models.score_flights(models.fit_delay_model(train), test)
    acc = scored.select(F.avg(((F.col("p_delayed") > 0.5) == F.col("delayed")).cast("double"))).first()[0]
    base = test.select(F.avg("label")).first()[0]
    assert acc > max(base, 1 - base) + 0.05


def test_approx_top_terms_match_reference_sql(spark, sf001):
    assert_same_rows(analysis_jobs.approx_top_terms(spark, sf001), text_sql.APPROX_TOP_TERMS_SQL, sf001)


def test_approx_top_pairs_match_reference_sql(spark, sf001):
    assert_same_rows(analysis_jobs.approx_top_similar_pairs(spark, sf001), text_sql.APPROX_TOP_SIMILAR_PAIRS_SQL,
                     sf001)


def test_graph_components_cover_every_document(spark, sf001):
    from tessera.plans import text_jobs
    comps = analysis_jobs.similarity_graph_components(spark, sf001)
    docs = text_jobs.doc_lengths(spark, sf001)
    assert comps.count() == docs.count()
    assert comps.where(F.col("component") > F.col("doc_id")).count() == 0


def test_cancelled_flights_and_repeated_lines_teach_nothing(spark):
    # Made-up flights: every flight that left was late; the cancelled ones say nothing about delays.
    def line(delay, month):
        return ",".join(["2007", str(month), "1", "1", "0", "905", "0", "0", "AA", "1", "N1", "0", "0", "0", "0", delay, "XAA"])
    rows = [("f", i, line("12" if i % 4 == 0 else "-2" if i % 4 == 1 else "NA", 1)) for i in range(400)]
    once = models.flight_features(spark.createDataFrame(rows, "source_file string, line_no long, line string"))
    copies = rows + [r for r in rows if r[1] % 4 == 0] * 3
    repeated = models.flight_features(spark.createDataFrame(copies, "source_file string, line_no long, line string"))
    assert once.where("label is null").count() == 200
    for flights in (once, repeated):
        scored = models.score_flights(models.fit_delay_model(flights), once)
        assert abs(scored.first().p_delayed - 0.5) < 0.01
