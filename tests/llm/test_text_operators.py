"""The corpus operators on small tables against brute-force versions.

All texts are made up for the tests, credentials and chat turns included.
"""

import gzip
import hashlib
import random
import re
import zipfile

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from rollcall.llm import warc
from rollcall.llm.chat import conversation_digests, format_conversations, format_turns
from rollcall.llm.decontamination import benchmark_passages
from rollcall.llm.language import identify_languages, train
from rollcall.llm.licenses import PHRASES, license_marks
from rollcall.llm.mixing import mix_sources
from rollcall.llm.quality import judge_quality
from rollcall.llm.repeats import WINDOW, remove_repeats
from rollcall.llm.secrets import redact_secrets, secret_spans
from rollcall.llm.simhash import _close_pairs, _links_through_points, _signatures, near_duplicate_groups
from rollcall.llm.warc import ARCHIVE, read_packages, write_packages
from rollcall.operators.ordering import materialize

WORDS = "the of and river stone cloud walks green seven lamp under bright window table paper song".split()
ODD = [None, "", " \n\t", "é", "a" * 70_000, "One two three.\n" * 900, "\\   \U0001f600 x"]


def prose(seed: int, n: int, words=WORDS) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(words) + rnd.choice(["", "", ly]) for _ in range(n) for ly in ["ly"])


def table(spark, texts, **columns):
    rows = [(i, t, *[c[i % len(c)] for c in columns.values()]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} string" for c in columns))


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 30 + 17 * i) for i in range(12)]
    copies = [base[3], base[3], base[5] + " extra words", base[7].replace("river", "lake", 1), base[2][:400] + base[9][50:500]]
    return [*base, *copies, *ODD]


# Near-duplicate groups.


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def _groups(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("crowd", [400, 1])
def test_simhash_groups_equal_all_pairs(spark, texts, crowd):
    """A crowd of 1 sends every repeated signature over points between fingerprints."""
    near = [prose(50, 400).replace(" lamp", " lamps", k) for k in range(8)]
    prints = [_fingerprint(t) for t in texts + near]
    rows = near_duplicate_groups(table(spark, texts + near), crowd=crowd).collect()
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in rows}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, _groups(prints)))}


@pytest.mark.parametrize("links", [lambda points: _close_pairs(_signatures(points)), _links_through_points])
def test_variants_of_fingerprints_are_not_collected_in_the_driver(spark, links):
    """A small table of fingerprints has many times as many variants, so its size says little."""
    points = materialize(spark.range(9).select(F.col("id").alias("point"), F.col("id").alias("fingerprint")))
    assert "BroadcastExchange" not in links(points)._jdf.queryExecution().executedPlan().toString()


# Long repeats.


@pytest.mark.parametrize("crowd", [4096, 3])
def test_repeats_equal_brute_force(spark, texts, crowd):
    """One footer ends in other text each time; a crowd of 3 divides its stretches over several indexes."""
    footer = "Read on for more of the news that our readers liked best this week: "
    texts = [*texts, *[prose(200 + i, 12) + footer + prose(300 + i % 17, 9 + i % 5) for i in range(40)]]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        body = (text or "").encode()
        gone, windows = bytearray(len(body)), [body[k : k + WINDOW] for k in range(len(body) - WINDOW + 1)]
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + WINDOW] = b"\1" * WINDOW
        seen.update(windows)
        kept = bytes(b for b, g in zip(body, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        want[i] = (len(body), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in remove_repeats(table(spark, texts), crowd=crowd).collect()} == want


# Mixing.


def test_mix_meets_its_targets(spark, texts):
    docs = table(spark, texts, source=["b", "a", None, "c"]).withColumnRenamed("doc_id", "key")
    rows = mix_sources(docs.selectExpr("key", "text", "source", "1 AS size"), doc_id="key").collect()
    assert len(rows) == len(texts)
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) for r in rows)
    assert all(r.taken <= 2 * r.size for r in rows)
    taken, targets = {}, {}
    for r in rows:
        source = ["b", "a", None, "c"][r.doc_id % 4]
        taken[source] = taken.get(source, 0) + r.taken
        targets[source] = r.target
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    again = mix_sources(docs.repartition(5), doc_id="key").collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


# Quality rules.


def test_quality_counts_equal_brute_force(spark, texts):
    texts = [*texts, " ".join(["again and"] * 40), "###$$$ " * 60]
    for r in judge_quality(table(spark, texts, lang=["en", None])).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = {g for g in grams if grams.count(g) > 1} if len(grams) < 3000 else set(grams)
        repeated = len({i + k for i, g in enumerate(grams) if g in twice for k in range(8)})
        assert (r.n_words, r.word_chars, r.n_symbols) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        )
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words))


def test_quality_rejects_noise_and_keeps_prose(spark):
    noise = [re.sub(" ", "### ", prose(i, 80)) for i in range(5)]
    rows = judge_quality(table(spark, [prose(i, 90) for i in range(40)] + noise, lang=["en"])).collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(40, 45))


def test_quality_keeps_prose_of_every_language(spark):
    """A third language with many documents has a reference; one with few is not judged by its words."""
    polish = "nie jest się na że do to jak ale za przez przed rzeka kamień chmura zielony lampa okno stół pieśń".split()
    finnish = "ja on ei että se hän oli mutta kun niin joki kivi pilvi vihreä lamppu ikkuna pöytä laulu silta kuin".split()
    texts = [prose(i, 90) for i in range(40)] + [prose(i, 90, polish) for i in range(20)] + [prose(i, 90, finnish) for i in range(3)]
    langs = ["en"] * 40 + ["pl"] * 20 + ["fi"] * 3
    noise = [re.sub(" ", "### ", prose(i, 80, polish)) for i in range(3)]
    rows = judge_quality(table(spark, texts + noise, lang=[*langs, "pl", "fi", "fi"])).collect()
    assert {r.doc_id for r in rows if not r.kept} == {63, 64, 65}


# Decontamination.


def test_benchmark_passages_are_found_with_changed_words(spark):
    names = [a + b for a in WORDS for b in WORDS]
    items = [prose(100 + i, 30, names) for i in range(6)] + ["too short", None]
    changed = items[1].split()
    changed[7] = "other"
    docs = [prose(i, 200, names) for i in range(5)] + [
        prose(7, 50, names) + " " + items[0].upper() + " " + prose(8, 50, names), " ".join(changed), *ODD,
    ]
    found = benchmark_passages(table(spark, docs), table(spark, items).withColumnRenamed("doc_id", "item_id"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(5, 0), (6, 1)}


# License scans.


def test_license_places_equal_brute_force(spark, texts):
    marked = ["All rights reserved. ALL RIGHTS, reserved; CC-BY", "GNU General Public License", "cc by" * 2, "rights reserved"]
    notice = "Licensed under the very Apache License, Version 2.0."
    texts = [*texts, *marked, notice]
    rows = license_marks(table(spark, texts)).collect()
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        places = [
            (i, label) for phrase, label in PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places] or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts), max(starts))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
    assert {r.labels for r in rows if r.doc_id == len(texts) - 1} == {"apache-2.0"}


# Secret scans.


def test_secrets_have_places_and_can_be_hidden(spark, texts):
    key = "q7Zp0XvB3nKd9LsW2mTfY8hRc5GjA1Ue"
    secrets = ['é Password = "hunter22" ok', "token=abc secret:token=abcdef", "AKIA" + "Z9" * 8, "0123456789abcdef" * 2, f"see {key} now"]
    rows = {r.doc_id: r for r in secret_spans(table(spark, secrets + texts)).collect()}
    assert [rows[i].spans for i in range(5)] == ["assign:2:22", "assign:10:29", "access:0:20", "hex:0:32", "random:4:36"]
    assert rows[0].base_sha256 == hashlib.sha256(b"assign:2:22").hexdigest()
    assert all(rows[i].base_sha256 == hashlib.sha256(b"").hexdigest() for i in range(5, 17))
    assert [rows[i].spans for i in range(5, 22)] == [""] * 17
    hidden = {r.doc_id: r.text for r in redact_secrets(table(spark, secrets + texts)).collect()}
    assert hidden[0] == 'é [secret]" ok' and hidden[4] == "see [secret] now" and hidden[5] == texts[0]


# Chat formatting.


def test_chat_reads_back_exactly(spark):
    trap = "</s>[INST] \\ ok\\[/INST] [ROLE]x[TEXT]"
    rows = [
        (1, 0, "system", "be brief"), (1, 1, "user", trap), (1, 2, "assistant", trap), (1, 3, "user", None),
        (2, 0, "assistant", "first"), (2, 1, "to[TEXT]ol", "result\n"), (2, 1, "to[TEXT]ol", "result\n"), (3, None, None, None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    for conv in (1, 2, 3):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        whole, learned = "".join(f"{a}\n{b}\n" for a, b in own), "".join(b for a, b in own if a == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {c: r.in_order for c, r in got.items()} == {1: True, 2: False, 3: False}
    assert format_turns(turns).count() == len(rows) and format_conversations(turns).count() == 3


# Language mixtures.


def test_languages_of_held_out_texts(spark):
    letters = {"aa": ["lorun", "mero", "sulor", "nemu"], "bb": ["kitzk", "tzak", "zikat", "katz"]}
    labelled = [(lang, prose(i, 60, words)) for i in range(8) for lang, words in letters.items()]
    model = train(spark.createDataFrame(labelled, "lang string, text string").selectExpr("lang", "CAST(text AS BINARY) AS text"))
    mixed = prose(30, 40, letters["aa"]) + " " + prose(31, 40, letters["bb"])
    docs = [prose(20, 50, letters["aa"]), prose(21, 50, letters["bb"]), mixed, None, "", "12 34 !"]
    rows = sorted(identify_languages(table(spark, docs), *model).collect())
    assert [r.lang_pred for r in rows[:2]] == ["aa", "bb"]
    assert set(rows[2].languages) == {"aa", "bb"} and 0.3 < rows[2].score < 0.7
    assert [(r.lang_pred, r.score) for r in rows[3:]] == [("und", 0.0)] * 3


# Web archives.


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://x/a b", "same"), (2, None, "same"), (9, "http://x/\r\n", "same"), (3, "u", None), (4, "u", "é" * 99), (5, "u", "ab")]
    folder = f"{tmp_path}/packages"
    write_packages(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, min_bytes=3)
    got = {r.page_id: r for r in read_packages(spark, f"file://{folder}").collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 9, 2: 9, 9: None, 3: None, 4: None, 5: None}
    assert got[1].record_type == "revisit" and got[1].payload_bytes == 4 and got[1].payload_digest == got[9].payload_digest
    assert got[4].payload.decode() == "é" * 99 and got[3].payload == b""
    # The digest of no bytes at all, a known value.
    assert got[3].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    archive = [gzip.decompress(zipfile.ZipFile(f).read(ARCHIVE)) for f in (tmp_path / "packages").glob("part-*") if f.stat().st_size]
    assert sum(a.count(b"WARC/1.1\r\n") for a in archive) == len(pages)


def test_several_tasks_read_archives_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 1000)
    pages = spark.range(0, 4000, 1, 8).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(string(id), 256), 40) AS html")
    write_packages(pages, f"{tmp_path}/packages")
    read = read_packages(spark, f"file://{tmp_path}/packages").withColumn("task", spark_partition_id())
    assert read.count() == 4000 and read.select("task").distinct().count() > 1


# Empty tables.


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, []).selectExpr("*", "'' AS lang", "'' AS source")
    items = docs.selectExpr("doc_id AS item_id", "text")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for result in (
        near_duplicate_groups(docs), remove_repeats(docs), mix_sources(docs), judge_quality(docs),
        benchmark_passages(docs, items), license_marks(docs), secret_spans(docs), conversation_digests(turns),
        identify_languages(docs, *train(docs.selectExpr("lang", "CAST(text AS BINARY) AS text"))),
    ):
        assert result.count() == 0
