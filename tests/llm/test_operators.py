"""Corpus operators against brute force, exact round trips and held-out rows, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from hubsight.llm import archive, bpe, language, lines, mixing, quality, resampling, simhash, urls, vectors
from hubsight.llm.queries import token_digests, tokenizer_definition
from hubsight.session import new_work_path, stored

DOCS = "doc_id long, text string, lang string, source string, KEPT string"


def invented(seed: int, words: int, stock: str = "river stone window garden market letter winter bridge") -> str:
    """Made-up prose for the tests."""
    pick = random.Random(seed)
    return " ".join(pick.choice(stock.split()) + pick.choice(["", "s", "ed", "ing"]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    long = invented(1, 400)
    texts = [long, long, long.replace("river", "lake", 1), None, "", " \n\t ", "one", "One  two", invented(2, 120),
             invented(3, 20_000), "x" * 50_000, f"{invented(4, 60)}\n{invented(5, 30)}\nsame line here today",
             f"Same  line here today\n\n{invented(6, 70)}", "the of and " * 60]
    rows = [(i, t, None if i % 5 == 4 else "en", None if i % 4 == 3 else f"s{i % 4}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, "no id", "en", "s0", "x")], DOCS)


def test_simhash_groups_equal_brute_force(spark, docs):
    pick = random.Random(0)
    base = [pick.getrandbits(64) for _ in range(60)]
    prints = [b ^ sum(1 << i for i in pick.sample(range(64), pick.randrange(6))) for b in base for _ in range(4)]
    masks = [m & (1 << 64) - 1 for m in simhash.covering_masks(3)]
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3:
                assert any(a & m == b & m for m in masks)
    found = {r["id"]: r for r in simhash.near_duplicate_groups(docs).filter("id is not null").collect()}
    ids = sorted(found)
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if ((found[a]["fingerprint"] ^ found[b]["fingerprint"]) & (1 << 64) - 1).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: found[i]["component_id"] for i in ids} == group
    assert found[3]["fingerprint"] == found[5]["fingerprint"] == 0 and group[1] == 0


def test_repeated_lines_leave_and_others_stay(docs):
    found = {r["doc_id"]: r for r in lines.deduplicate_lines(docs).collect()}
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert found[0]["text"] == before[0] and found[1]["text"] == "" and found[1]["n_removed"] == 1
    assert found[2]["text"] == "", "one word of 400 differs"
    assert found[3]["text"] is None and found[5]["text"] == before[5] and found[None]["text"] == "no id"
    assert found[12]["text"] == "\n" + before[12].split("\n")[2], "case and blanks don't matter, blank lines stay"
    assert found[11]["text"] == before[11] and found[9]["text"] == before[9]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_similar_lines_are_found(spark):
    """Of made-up lines of 1 to 100 words with a fifth of the words or a few letters changed, nearly all similar ones go."""
    pick = random.Random(5)
    stock = ["".join(pick.choice("aeinorstlmdk") for _ in range(pick.randrange(2, 10))) for _ in range(3000)]
    pairs = []
    for n in (1, 2, 3, 5, 8, 10, 15, 25, 50, 100):
        for i in range(24):
            line = [pick.choice(stock) for _ in range(n)]
            if i % 2:
                other = " ".join(pick.choice(stock) if pick.random() < 0.17 else w for w in line)
            else:
                other = "".join("z" if x != " " and pick.random() < 0.04 else x for x in " ".join(line))
            pairs.append((n, " ".join(line), other))
    rows = [(2 * i + k, pair[k + 1]) for i, pair in enumerate(pairs) for k in range(2)]
    found = {r["doc_id"]: r["n_removed"] for r in lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    similar = [(n, found[2 * i + 1]) for i, (n, a, b) in enumerate(pairs) if edits(a, b) * 5 <= max(len(a), len(b))]
    assert len(similar) > 150 and all(gone for n, gone in similar if n < 4)
    assert sum(gone for _, gone in similar) >= 0.98 * len(similar)


def test_distances_run_in_spark_alone(spark, capsys):
    pairs = spark.createDataFrame([("a b", "a c")], "x string, y string")
    pairs.select(lines._distance_by_parts("x", "y"), lines._sum_of_parts("x", "y", 64)).explain()
    assert "Python" not in capsys.readouterr().out


def test_small_parts_add_up_to_no_less_than_the_distance(spark):
    """Made-up lines with words changed, put in and left out, and unlike ones."""
    rows = []
    for seed in range(40):
        line, other = invented(seed, 100 + 5 * seed).split(), invented(100 + seed, 200).split()
        changed = [o if i % 30 == 7 else w for i, (w, o) in enumerate(zip(line, other))]
        changed[40:40 + seed % 3] = other[:seed % 4]
        rows.append((" ".join(line[:len(changed)]), " ".join(changed if seed % 4 else other), seed % 4 > 0))
    found = spark.createDataFrame(rows, "x string, y string, near boolean").select(
        "near", F.length("x").alias("n"), F.levenshtein("x", "y").alias("whole"), lines._sum_of_parts("x", "y", 64).alias("parts")).collect()
    assert all(r["parts"] >= r["whole"] for r in found)
    assert all(r["parts"] <= 0.2 * r["n"] for r in found if r["near"])


def test_fingerprints_use_the_same_bits_at_every_length(spark):
    rows = spark.createDataFrame([([-1] * n,) for n in (1, 63, 64, 255, 256, 1000)], "h array<long>")
    assert {r[0] for r in rows.select(lines._fingerprint("h")).collect()} == {(1 << 62) - 1}


def test_long_lines_by_parts(spark):
    """Parts never make two lines look closer than they are, and hardly any farther where a few words were changed or put in."""
    rows = []
    for seed in range(40):
        line = invented(seed, 800 if seed % 2 else 80).split()
        other = invented(100 + seed, 800).split()
        changed = [o if i % 40 == seed else w for i, (w, o) in enumerate(zip(line, other))] if seed % 4 < 3 else other
        changed[9:9] = other[:seed // 2]
        rows.append((" ".join(line), " ".join(changed), seed % 4 < 3))
    found = spark.createDataFrame(rows, "x string, y string, near boolean").select(
        "near", F.length("x").alias("n"), F.levenshtein("x", "y").alias("whole"), lines._distance_by_parts("x", "y").alias("parts")).collect()
    assert all(r["parts"] >= r["whole"] for r in found)
    assert all(r["parts"] <= 0.2 * r["n"] for r in found if r["near"] and r["n"] > 4000)


def test_long_lines_are_compared_exactly(spark):
    """Repeated phrases, other alphabets and moved parts, all made up for the test, give the same distance as Spark's function."""
    line = invented(3, 120)
    pairs = [("ab " * 200, "ba " * 190), (line, line[400:] + line[:400]), (line, line[:300] + line[290:]), ("\u00e9\U0001f600x" * 90, "x\u00e9" * 150),
             (line, line), ("", "abc"), (line, "")]
    found = spark.createDataFrame(pairs, "x string, y string").select(
        F.levenshtein("x", "y").alias("whole"), lines._distance_by_parts("x", "y").alias("parts")).collect()
    assert [r["parts"] for r in found] == [r["whole"] for r in found]


def test_stored_tables_leave_no_shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = files.getAllFiles().mkString(" ").count("/shuffle_")
    table = stored(spark.range(1000).groupBy(F.col("id") % 100).count(), "counts")
    assert files.getAllFiles().mkString(" ").count("/shuffle_") <= before
    assert table.count() == 100


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        assert r["taken"] <= 3 * r["size"] and r["taken"] == sum(d["words"] for d in r["draws"])
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    assert len(rows) == docs.count() and target == mixing.source_targets(sizes)
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)


def test_source_targets_and_quotas():
    assert mixing.source_targets({"a": 100, "b": 100, None: 1}) == {"a": 66.0, "b": 132.0, None: 3.0}
    assert mixing.source_targets({}) == {} and mixing.source_targets({"a": 0}) == {"a": 0.0}
    counts = np.array([10, 0, 33])
    dealt = mixing.split_quotas(counts, 5, np.random.default_rng(1))
    assert dealt.sum(axis=0).tolist() == counts.tolist() and np.ptp(dealt.sum(axis=1)) <= 2


def test_archive_round_trip(spark):
    pages = spark.createDataFrame(
        [(3, "http://a/", "<p>é</p>"), (1, "http://b/\n", "<p>é</p>"), (2, None, None), (4, "c", ""), (5, "d", "y" * 10**6)],
        "page_id long, url string, html string")
    path = new_work_path(spark, "archive_test")
    archive.write_archive(pages, path)
    found = {r["page_id"]: r for r in archive.read_archive(spark, path).collect()}
    for r in pages.collect():
        payload = (r["html"] or "").encode()
        got = found[r["page_id"]]
        assert bytes(got["payload"]) == payload and got["payload_bytes"] == len(payload)
        assert got["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert [(found[i]["record_type"], found[i]["refers_to"]) for i in range(1, 6)] == [
        ("response", None), ("response", None), ("revisit", 1), ("revisit", 2), ("response", None)]
    head, _, block = bytes(found[1]["record"]).partition(b"\r\n\r\n")
    assert head.startswith(b"WARC/1.1\r\n") and block == "<p>é</p>".encode() + b"\r\n\r\n"
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_url_rules_and_templates(spark):
    rules = [("allow", "org/"), ("block", "x.org/b"), ("block", "com/bad/")]
    listed = [("http://X.ORG/b1?q", "x.org/b"), ("http://x.org/a", "org/"), ("http://notorg/", None), (None, None), ("x.org/b", None),
              *[(f"http://s{i % 3}.com/bad/{i}", "com/bad/") for i in range(60)], ("http://s1.com/new/9", None)]
    rows = urls.judge_urls(spark.createDataFrame([(u, "mine") for u, _ in listed], "url string, host string"), rules).collect()
    assert len(rows) == len(listed)
    found = {r["url"]: r for r in rows}
    assert {u: found[u]["rule"] for u, _ in listed} == dict(listed)
    assert found["http://X.ORG/b1?q"]["verdict"] == "block" and found["http://x.org/a"]["verdict"] == "allow"
    assert found[None]["host"] == found[None]["path"] == "" and found["http://s1.com/new/9"]["verdict"] == "block"


def test_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(0)
    base = pick.normal(size=(40, 16))
    stack = [*(base[i % 40] + pick.normal(size=16) * 0.05 * (i // 40) for i in range(200)), base[0]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*stack, *odd])]
    found = {r["id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), leaf=50).collect()}
    unit = np.array(stack) / np.linalg.norm(stack, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = np.array([found[i]["n_links"] for i in range(len(stack))])
    assert links.sum() >= 0.97 * (near.sum() - len(stack)) and (links <= near.sum(axis=1) - 1).all()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(len(stack), len(rows)))


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, float(i), 0.0]) for i in range(4)] + [(10, [1.0, 2.0]), (11, [1.0, 2.0]), (12, [-1.0, 2.0])]
    found = {r["id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found[11]["component_id"] == 10 and found[10]["n_links"] == found[11]["n_links"] == 1 and found[12]["n_links"] == 0


def test_tokens_equal_the_library(spark, docs):
    definition = tokenizer_definition()
    library, own = Tokenizer.from_str(definition), bpe.Transducer(definition)
    pick = random.Random(3)
    texts = ["", "it's <|endoftext|>9 ½", "ΑΣ İ", "ab" * 3000, "a" * 999, "日本語 🤖", *[
        "".join(pick.choice("aeinstrl ") for _ in range(300)) for _ in range(50)]]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.names(ids) == library.decode(ids, skip_special_tokens=False)
    assert own.decode(own.encode("Grüße, 🤖").tolist()) == "grüße , 🤖 "
    rows = bpe.decode(bpe.encode(docs, definition), definition).collect()
    assert {r["doc_id"]: r["decoded"] for r in rows}[7] == "one two " and len(rows) == docs.count()


def test_short_words_equal_the_stream():
    transducer = bpe.Transducer(tokenizer_definition())
    for word in ["river", "windowgardens", "cióndoque", "x" * 40, "'s", "7", "zzqxj"]:
        spelled = "".join(map(transducer.bytes.__getitem__, word.encode()))
        assert transducer._short(spelled) == transducer.words[word] == tuple(transducer.ids[t] for t in transducer.stream([spelled]))


def test_digests_of_decoded_text(spark, tmp_path):
    spark.createDataFrame([(1, "Grüße, 🤖"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in token_digests(spark, str(tmp_path)).collect()}
    assert found[1]["text_sha256"] == hashlib.sha256("grüße , 🤖 ".encode()).hexdigest() != found[1]["decoded_sha256"]
    assert found[2]["text_sha256"] == hashlib.sha256(b"").hexdigest()


def test_quality_measures_equal_brute_force(docs):
    for r in quality.quality_rules(docs).collect():
        text = r["text"] or ""
        own = [w for w in text.replace("\x0b", " ").split()]
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        often = {w for w in windows if windows.count(w) > 1} if len(own) < 1000 else None
        written = [x for x in text.split("\n") if x.strip()]
        assert r["n_words"] == len(own) and r["word_chars"] == sum(map(len, own))
        assert r["n_dup_lines"] == len(written) - len(set(written))
        if often is not None:
            assert r["n_repeat_words"] == len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})
        assert not (r["base_failed"] and r["kept"])


def test_languages_of_held_out_texts(spark):
    stock = {"aa": "river stone window garden market", "bb": "fluss stein fenster garten markt"}
    rows = [(i, invented(i, 30, stock[lang]), lang) for i in range(40) for lang in stock]
    train = spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string")
    models = language.learn(train, language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    asked = [(lang, invented(1000 + i, 12, stock[lang])) for i in range(10) for lang in stock]
    odd = [("und", None), ("und", "12 !"), ("aa", "window" * 5000)]
    found = language.identify(spark.createDataFrame([*asked, *odd], "score string, text string"), models).collect()
    assert {r["text"]: r["lang_pred"] for r in found} == {t: lang for lang, t in [*asked, *odd]}
    assert all(0 <= r["score"] <= 1 for r in found)


def test_words_scored_together_score_as_alone():
    models = language.fit({"en": ["the stone in the river", "a letter"], "de": ["der Stein im Fluss", "ein Brief"]}, ["▁the", "st", "ein", "▁e", "er", "ter"])
    words = ["stein", "river", "ﬀ", "e" * 40, "letter" * 20, "the"]
    models.remember(words)
    for word in words:
        assert models.scores[models[word]] == pytest.approx(models.log_probability("▁" + word))


def test_resampling_prefers_the_target(spark):
    good = [(i, invented(i, 40)) for i in range(60)]
    poor = [(100 + i, invented(i, 40, "buy cheap now click")) for i in range(40)]
    rows = spark.createDataFrame([*good, *poor, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(20)], "doc_id long, quality int")
    kept = {r["id"] for r in resampling.resample(rows, labels).filter("kept").collect()}
    assert len(kept) == 61 and set(range(60)) <= kept and not {500, 501} & kept
    for share, drawn in ((0.001, 0), (1.0, 100)):
        assert resampling.resample(rows, labels, share=share).filter("kept").count() == drawn
    numbers = spark.createDataFrame([(float(x % 37),) for x in range(1000)], "x double")
    assert resampling.kth_largest(numbers, "x", 100) == sorted((x % 37 for x in range(1000)), reverse=True)[99]


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert simhash.near_duplicate_groups(none).count() == lines.deduplicate_lines(none).count() == 0
    assert mixing.mix_sources(none).count() == quality.quality_rules(none).count() == 0
    assert resampling.resample(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert urls.judge_urls(spark.createDataFrame([], "url string"), [("allow", "org/")]).count() == 0
