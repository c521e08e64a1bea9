"""Web page and embedding operators against plain versions on small rows made up for the tests."""

import hashlib
import itertools
import re
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from opticart.llm import embedding_dedup, topk_search, url_rules, warc
from opticart.llm.components import connected_components


def vectors(spark):
    order = np.random.default_rng(5)
    rows = order.normal(size=(300, 16))
    rows[100:160] = rows[7] + order.normal(scale=0.12, size=(60, 16))
    rows[160:170] = rows[7]
    listed = [*rows.tolist(), None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16]
    return spark.createDataFrame(list(enumerate(listed)), "vec_id long, embedding array<double>"), rows


def test_embedding_groups_equal_brute_force(spark):
    frame, rows = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(rows))
    for _ in range(len(rows)):
        root = np.minimum(root, np.where(linked, root, len(rows)).min(1))
    want = {i: (int(n), int(r)) for i, (n, r) in enumerate(zip(linked.sum(1), root))} | {i: (0, i) for i in range(300, 306)}
    for size in (32, 2048):
        found = embedding_dedup.cosine_components(frame, 0.95, block_rows=size).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert embedding_dedup.cosine_components(frame.where("vec_id >= 300")).where("n_links = 0 AND kept").count() == 6


def test_embeddings_are_not_shuffled_for_each_comparison(spark):
    rows = np.random.default_rng(6).normal(size=(2000, 64))
    frame = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    shuffled = lambda: {f: f.stat().st_size for d in folders for f in Path(d).rglob("shuffle_*.data")}
    before, limit = shuffled(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        embedding_dedup.cosine_components(frame, 0.95, block_rows=64)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum(size for f, size in shuffled().items() if f not in before) < 8 * rows.nbytes


def test_top_matches_equal_brute_force(spark):
    frame, rows = vectors(spark)
    whole = np.floor(256 * np.vstack((rows, np.zeros(16)))).astype(int)
    ids = np.array([*range(300), 302])
    found = topk_search.search_top_k(frame, F.col("vec_id") % 20 == 0, 5, tile_rows=64)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scores = whole @ whole.T
    for query in range(0, 300, 20):
        best = sorted((-s, i) for s, i in zip(scores[query].tolist(), ids.tolist()) if i != query)[:5]
        assert got[query] == [(i, -s) for s, i in best]
    assert topk_search.search_top_k(frame.where("vec_id = 0"), F.lit(True)).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.range(200).select((F.col("id") * 7 % 211).alias("a"), ((F.col("id") + 1) * 7 % 211).alias("b"))
    assert connected_components(links).select("component_id").distinct().count() == 1


def test_components_of_few_links_take_few_tasks(spark):
    links = spark.range(1, 3000).select("id", (F.col("id") - F.col("id") % 50).alias("hub"))
    partitions = 64
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    tracker, group = spark.sparkContext.statusTracker(), "components of few links"
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup(group, group)
        found = {r.id: r.component_id for r in connected_components(links, "id", "hub").collect()}
        stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
        tasks = sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in old.items():
            spark.conf.set(name, value)
    assert found == {i: i - i % 50 for i in range(3000)}
    assert tasks < 8 * partitions


def test_urls_follow_the_longest_rule_or_mined_ones(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/", "allow")]
    urls = ["HTTP://A.Example.NET/en/x?q#f", "http://example.net/de/", "http://xexample.net/en/", "http://net", "mailto:x", None, "http://b.org/a://c/d",
            "http://pills.shop.com/x"] + ["http://pills.y.net/a"] * 30 + ["http://news.z.org/a"] * 30
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(8)] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("net/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), ("org/", "allow"), (None, "block")]
    for i, url in enumerate(urls):
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        assert (found[i].host, found[i].path) == ((match[1].lower(), match[2]) if match else ("", ""))


def test_a_rare_spam_host_gets_a_rule_among_many_clean_ones(spark):
    # Made-up URLs: four of 60,004 labelled ones are spam.
    clean = spark.range(60_000).select("id", F.format_string("http://news%s.org/a", F.translate(F.col("id") % 50, "0123456789", "abcdefghij")).alias("url"))
    spam = spark.createDataFrame([(-i, "http://casino-win.net/a") for i in range(1, 5)] + [(-9, "http://casino-win.shop.com/a")], "id long, url string")
    found = url_rules.judge_urls(clean.union(spam), [("net/", "block"), ("org/", "allow")], "id").where("id = -9").first()
    assert (found.rule, found.verdict) == (None, "block")


def test_long_urls_are_mined_whole(spark):
    # Made-up URLs: a word in the host decides, all share a long path.
    path = "the/quick/brown/fox/jumps/over/a/lazy/dog/in/our/old/garden/every/single/sunny/day/of/this/long/warm/summer/season/here"
    spam, clean = ["casino", "pills", "bets", "adult", "farm", "cheap", "win", "ads"], ["news", "weather", "sports", "music", "museum", "library", "school", "bakery"]
    urls = [f"http://{h}.{end}/{path}" for hosts, end in ((spam, "net"), (clean, "org")) for h in hosts for _ in range(3)]
    urls += [f"http://{h}.shop.com/{path}" for h in spam + clean]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(pages, [("net/", "block"), ("org/", "allow")]).where("rule IS NULL").orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block"] * len(spam) + ["allow"] * len(clean)


def test_mined_verdicts_equal_brute_force(spark):
    order = np.random.default_rng(4)
    rows = []
    for i in range(400):
        tokens = [t for t in "abcdefg" if order.random() < 0.45]
        spam = {"a", "b"} <= set(tokens) or {"c", "d", "e"} <= set(tokens)
        rows.append((i, tokens, None if i % 4 == 0 else "block" if spam != (order.random() < 0.04) else "allow"))
    frame = spark.createDataFrame(rows, "key long, tokens array<string>, label string")
    found = {tuple(r.tokens): r.learned for r in url_rules.learned_verdicts(frame, url_rules.mine_rules(frame)).collect()}
    for _, tokens, _ in rows:
        best = (0, "none")
        for size in range(1, len(tokens) + 1):
            for part in itertools.combinations(tokens, size):
                labels = [label for _, other, label in rows if label and set(part) <= set(other)]
                for label in ("allow", "block"):
                    if labels.count(label) >= max(3, 0.9 * len(labels)):
                        best = max(best, (labels.count(label) / len(labels), label))
        assert found.get(tuple(tokens), "none") == best[1]


def test_every_mined_rule_counts(spark):
    # Made-up URLs: 676 spam hosts, and two words that only together mean spam.
    hosts = ["".join(x) + "bets" for x in itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=2)]
    urls = [f"http://{h}.net/" for h in hosts for _ in range(3)] + ["http://cheap.net/pills"] * 9
    urls += [f"http://{end}/{word}" for word in ("cheap", "pills") for end in ("org", "net") for _ in range(4)]
    urls += [f"http://{h}.shop.com/" for h in hosts] + ["http://shop.com/cheap/pills"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(pages, [("net/", "block"), ("org/", "allow")]).where("rule IS NULL")
    assert found.where("verdict = 'block'").count() == found.count() == 677


def test_repeated_rows_count_fully_and_no_labels_give_no_rules(spark):
    rows = [(["x", "y"], "block", 9001), (["x", "y"], "allow", 999), (["x", "z"], "allow", 5000), (["y", "z"], "allow", 9000), (None, "block", 5), (["x"], None, 5)]
    frame = spark.createDataFrame(rows, "tokens array<string>, label string, n int").withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))
    found = {(tuple(r["items"]), r.label): (r.support, r.key) for r in url_rules.mine_rules(frame).rules.collect()}
    assert found == {(("x", "y"), "block"): (9001, "x"), (("z",), "allow"): (14000, "z")}
    assert url_rules.mine_rules(frame.where("label IS NULL")).rules.isEmpty()
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), [("net/", "block")]).isEmpty()


def test_archives_return_every_payload(spark, tmp_path):
    payloads = ["", None, "short", "short", "é" * 60, "é" * 60, "x" * 100, "x" * 100, "long\r\n\r\n" * 9000]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://h/{i} \n", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    index = warc.write_archives(pages.repartition(2), str(tmp_path), frame_bytes=500)
    found = {r.page_id: r for r in warc.read_archives(index).collect()}
    originals = {5: 4, 7: 6}
    for i, payload in enumerate(p.encode() if p else b"" for p in payloads):
        r = found[i]
        assert (r.payload_bytes, r.digest, r.refers_to) == (len(payload), hashlib.sha256(payload).hexdigest(), originals.get(i))
        assert r.record_type == ("revisit" if i in originals else "response") and r.payload == (None if i in originals else payload)
    for bundle in tmp_path.glob("*.warc.zst"):
        sizes = warc.read_seek_table(bundle.read_bytes())
        offsets = {r.frame_offset for r in index.where(F.col("bundle").endswith(bundle.name)).collect()}
        assert offsets == {sum(s for s, _ in sizes[:i]) for i in range(len(sizes))}
