"""Corpus operators against plain Python on small made-up tables, odd rows included."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shoplens.llm import (exact_dedup, line_dedup, mixing, near_dedup, page_text, piece_encoding, quality_ranking,
                          quality_rules, secret_scan, token_store)
from shoplens.llm.corpus import FILTER_BEFORE_SHUFFLE, SHUFFLE_CLEANUP, stored

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_secret_scan_finds_patterns_and_learns_formats(documents, prose):
    source = random.Random(1)
    # Keys and tokens below are random, made up for the test.
    keys = ["AKIA" + "".join(source.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16)) for _ in range(80)]
    rows = [(i, f"{prose(i, 30)} {key} {prose(i + 99, 20)} item{i}andmoretext{i}") for i, key in enumerate(keys)]
    rows += [(500, "Password: 'abc123' secret=xy"), (501, None), (502, "")]
    found = {row.doc_id: row for row in secret_scan.secret_report(documents(rows)).collect()}
    assert all(found[i].n_access == 1 for i in range(80))
    assert found[500].n_assign == 1 and found[500].spans.startswith("assign:0:17")
    assert found[501].spans == found[502].spans == ""


@pytest.mark.parametrize("share", [0.01, 0.05, 0.2, 0.5])
def test_formats_are_reported_however_often_they_leak(documents, prose, share):
    source = random.Random(3)
    # Keys below are random, made up for the test. Some are labelled by an assignment, others stand alone.
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZ0123456789"

    def key():
        return "zk_" + "".join(source.choice(letters) for _ in range(20))

    rows = [(i, f"secret={key()}") for i in range(200)]
    texts = [prose(i, 40) + f" item{i}of{i * 7} 2024-03-{i % 28 + 1:02d} www.shop{i}.example/page{i}" for i in range(300)]
    ordinary = {word for text in texts for word in secret_scan.TOKEN.findall(text)}
    planted = [key() for _ in range(max(3, int(share / (1 - share) * len(ordinary))))]
    rows += [(1000 + i, text) for i, text in enumerate(texts)] + [(5000 + i, x) for i, x in enumerate(planted)]
    learnt = {row.doc_id: row.n_learnt for row in secret_scan.secret_report(documents(rows)).collect()}
    assert sum(learnt[5000 + i] for i in range(len(planted))) >= 0.95 * len(planted)
    assert sum(learnt[1000 + i] for i in range(len(texts))) <= 0.005 * sum(len(secret_scan.TOKEN.findall(x)) for x in texts)


def test_automaton_prefers_its_own_format():
    source = random.Random(2)
    digits = ["key-" + "".join(source.choice("0123456789") for _ in range(12)) for _ in range(300)]
    own = secret_scan.Automaton(digits)
    assert own.states < 40
    assert own.log_likelihood("key-123456789012") > own.log_likelihood("yek-abcdefghijkl") + 10


def test_quality_counts_match_plain_python(documents, odd_rows, prose):
    rows = [*odd_rows, (20, "a b c a b c a b c"), (21, "x y z\nx y z\n\n#tag $5"), (22, " ".join(["spam"] * 90))]
    texts = {}
    for doc_id, text, *_ in rows:
        texts.setdefault(doc_id, []).append(text or "")
    result = quality_rules.judge(documents(rows)).collect()
    assert len(result) == len(rows)
    for row in result:
        options = []
        for text in texts[row.doc_id]:
            own = WORDS.findall(text)
            windows = list(zip(own, own[1:], own[2:]))
            again = {x for x in windows if windows.count(x) > 1} if len(own) < 1000 else set()
            options.append((len(own), len({i + k for i, x in enumerate(windows) if x in again for k in range(3)})))
        assert (row.n_words, row.n_repeat_words) in options
    assert {row.doc_id for row in result if row.kept} >= {3, 4, 7}
    assert not next(row for row in result if row.doc_id == 22).kept


def test_common_junk_does_not_widen_its_own_limits(documents, prose):
    # Made-up junk: 40% of one source, and one document of a source that has only two.
    def junk(i):
        return prose(i, 80).replace("e", "#")

    rows = [(i, junk(i) if i < 80 else prose(i, 80), "forum" if i < 200 else "web") for i in range(700)]
    rows += [(900, junk(900), "tiny"), (901, prose(901, 80), "tiny")]
    kept = {row.doc_id for row in quality_rules.judge(documents(rows)).collect() if row.kept}
    assert kept == {*range(80, 700), 901}


def test_exact_copies(documents, odd_rows, prose):
    rows = [*odd_rows, (30, "x" * 20_000), (31, "X" * 20_000), (32, "x" * 19_999 + "y")]
    result = exact_dedup.find_copies(documents(rows), block=64).collect()
    assert len(result) == len(rows)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault((text or "").lower(), []).append(doc_id)
    expected = sorted((str(i), str(max(g, key=lambda x: -1 if x is None else x)), len(g)) for g in groups.values() for i in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in result) == expected
    assert sum(row.kept for row in result) == len(groups)


def test_mix_reaches_targets(documents, prose, odd_rows):
    rows = [(i, prose(i, 5 + i % 60), f"s{i % 4 if i % 3 else 0}") for i in range(600)] + odd_rows
    result = mixing.plan_mix(documents(rows)).collect()
    assert len(result) == len(rows)
    by_source = {}
    for row in result:
        assert row.taken <= 2 * row.size and all(0 <= x <= 1 for x in row.positions)
        by_source.setdefault(row.source, []).append(row)
    total = sum(row.size for row in result)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(1.5 * total)
    for own in by_source.values():
        assert abs(sum(row.taken for row in own) - own[0].target) <= max(row.size for row in own)
    docs = documents(rows)
    assert mixing.in_training_order(docs).count() == sum(len(row.positions) for row in result)


def components(nodes, links):
    """The smallest node that links reach from each node."""
    root, changed = {i: i for i in nodes}, True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicates_match_brute_force(documents, prose, odd_rows):
    source, rows = random.Random(3), list(odd_rows[:2])
    for group in range(12):
        base = prose(group + 1000, 120).split()
        for copy in range(6):
            own = list(base)
            for _ in range(copy):
                own[source.randrange(len(own))] = "changed"
            rows.append((100 + 10 * group + copy, " ".join(own)))
    sets = {}
    for doc_id, text, *_ in rows:
        own = (text or "").lower().split()
        sets[doc_id] = {tuple(own[i:i + 5]) for i in range(len(own) - 4)}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    result = {row.doc_id: row for row in near_dedup.near_duplicates(documents(rows)).collect()}
    assert {i: row.component_id for i, row in result.items()} == components(sets, links)
    assert {i: row.n_shingles for i, row in result.items()} == {i: len(own) for i, own in sets.items()}


def test_blocks_of_a_bucket_connect_all_similar_sets(documents, prose, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    source, base, rows = random.Random(6), prose(7, 100).split(), []
    for doc_id in range(40):
        own = list(base)
        for _ in range(doc_id % 4):
            own[source.randrange(len(own))] = f"changed{doc_id}"
        rows.append((doc_id, " ".join(own)))
    docs = documents(rows)
    sets = near_dedup.sketches(docs).dropDuplicates(["set_id"]).selectExpr("set_id node", "n_shingles mark", "set_id root")
    close = near_dedup.close_sketches(docs.select("doc_id", near_dedup.word_hashes().alias("words")).join(
        near_dedup.sketches(docs).dropDuplicates(["set_id"]).select("doc_id", "set_id"), "doc_id"))
    sets = sets.join(close, "node").cache()
    rest = sets.selectExpr("explode(bands) bucket", "node", "mark", "root")
    found = [(row.a, row.b) for row in near_dedup.alike_pairs(rest, sets.select("node", "print", "bands", "sample")).collect()]
    expected, all_sets = set(), sets.collect()
    for a, b in combinations(sorted(all_sets, key=lambda row: row.node), 2):
        common = len(set(a.sample) & set(b.sample))
        if set(a.bands) & set(b.bands) and 100 * common >= 75 * (a.mark + b.mark - common):
            expected.add((a.node, b.node))
    nodes = [row.node for row in all_sets]
    assert len(expected) > 50 and len(found) == len(set(found)) and set(found) <= expected
    assert components(nodes, found) == components(nodes, expected)


def test_near_duplicates_read_the_texts_twice(spark, documents, prose, scratch, monkeypatch):
    # Once for the sketches, and once for all comparisons of full sets.
    common = prose(1, 200)
    path = f"{scratch}/documents"
    documents([(i, f"{common} {prose(i + 10, 20 * (i % 5))}") for i in range(40)]).write.parquet(path)
    write, plans = DataFrameWriter.parquet, []

    def parquet(self, *args, **options):
        plans.append(self._df._jdf.queryExecution().optimizedPlan().toString())
        write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    near_dedup.near_duplicates(spark.read.parquet(path))
    assert sum("n_chars" in plan for plan in plans) == 2


def test_near_duplicates_shuffle_needed_texts_only(spark, documents, prose, scratch, monkeypatch):
    path = f"{scratch}/documents"
    common = prose(1, 200)
    documents([(i, f"{common} {prose(i + 10, 20 * (i % 5))}") for i in range(40)] + [
        (i, prose(i, 50)) for i in range(100, 300)]).write.parquet(path)
    write, plans = DataFrameWriter.parquet, []

    def parquet(self, *args, **options):
        plans.append(self._df._jdf.queryExecution().optimizedPlan().toString())
        write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    names = ("spark.sql.autoBroadcastJoinThreshold", *FILTER_BEFORE_SHUFFLE)
    before = [spark.conf.get(name) for name in names]
    spark.conf.set(names[0], "-1")  # as with tables too large to broadcast
    try:
        found = near_dedup.near_duplicates(spark.read.parquet(path)).where("not kept").count()
        assert [spark.conf.get(name) for name in names[1:]] == before[1:]
    finally:
        spark.conf.set(names[0], before[0])
    assert found == near_dedup.near_duplicates(spark.read.parquet(path)).where("not kept").count() > 0
    assert any("might_contain" in plan and "n_chars" in plan for plan in plans)


def test_samples_tell_how_similar_large_sets_are():
    numbers = np.random.default_rng(4).integers(0, 1 << 63, 13_000, dtype=np.uint64)
    own, close, far = numbers[:10_000], numbers[1_000:11_000], numbers[3_000:]  # similarities 0.82 and 0.54
    few = numbers[:300]
    alike, sure = near_dedup.alike_samples(near_dedup.sample(own), [near_dedup.sample(x) for x in (close, far, few)])
    assert alike.tolist() == [True, False, False] and not sure.any()
    alike, sure = near_dedup.alike_samples(near_dedup.sample(few), [near_dedup.sample(x) for x in (few[:225], few[:224])])
    assert alike.tolist() == sure.tolist() == [True, False]


def test_lines_are_kept_once(documents, prose):
    shared, other = prose(1, 40), prose(2, 40)
    rows = [(1, f"{shared}\n{prose(3, 30)}"), (2, f"{prose(4, 30)}\n{shared.upper()}\n\nshort"), (3, f"{other}\nshort\n"),
            (4, other), (5, None), (6, "")]
    result = {row.doc_id: row for row in line_dedup.without_repeated_lines(documents(rows)).collect()}
    assert result[1].text == rows[0][1] and result[2].text == f"{prose(4, 30)}\n\nshort"
    assert result[3].text == f"{other}\n" and result[4].text == "" and result[5].text is None and result[6].text == ""


def edited(line, edits, seed):
    """``line`` with that many words replaced, added or taken out at random places."""
    source, own = random.Random(seed), line.split()
    for i in range(edits):
        at = source.randrange(len(own))
        own[at:at + 1] = source.choice([[f"new{i}"], [f"more{i}", own[at]], []])
    return " ".join(own)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_within_the_edit_limit_are_found(documents, prose):
    # Deliberately corrupted copies of made-up lines, with as many edits as the limit allows, and some with more.
    lines = [prose(i, length) for i, length in enumerate([9, 12, 18, 30, 50, 90, 200] * 50)]
    copies = [edited(line, int(line.count(" ") * 0.1 + 0.1 if i % 5 else line.count(" ") * 0.2), i) for i, line in enumerate(lines)]
    rows = [*enumerate(lines), *enumerate(copies, 1000)]
    gone = {row.doc_id - 1000 for row in line_dedup.without_repeated_lines(documents(rows)).collect() if row.n_removed}
    pairs = [(a.split(), b.split()) for a, b in zip(lines, copies)]
    near = {i for i, (a, b) in enumerate(pairs) if edit_distance(a, b) <= int(0.1 * max(len(a), len(b)))}
    assert gone <= near and len(near) > 200
    assert len(gone) >= 0.9 * len(near), f"{len(gone)} of {len(near)}"


def test_a_common_phrase_makes_few_pairs(documents, prose):
    rows = [(i, f"{prose(i, 12)} this phrase stands in every one of the lines here {prose(i + 9000, 12)}") for i in range(4000)]
    sizes = line_dedup.line_buckets(documents(rows)).groupBy("bucket").count()
    assert sizes.selectExpr("sum(count * (count - 1) / 2)").first()[0] < 4 * len(rows)


def test_common_words_make_few_pairs(documents, prose):
    # Made-up lines: half of each one's words stand in every line, the others in no other line.
    common = prose(1, 60)
    rows = [(i, f"{common} {prose(i + 100, 60)}") for i in range(3000)]
    sizes = line_dedup.line_buckets(documents(rows)).groupBy("bucket").count()
    assert sizes.selectExpr("sum(count * (count - 1) / 2)").first()[0] < 50 * len(rows)


def test_stored_tables_leave_no_shuffle_files(spark, monkeypatch):
    write, during = DataFrameWriter.parquet, []

    def parquet(self, *args, **options):
        during.append(spark.conf.get(SHUFFLE_CLEANUP))
        write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)

    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if name.endswith(".data")}

    before = shuffle_files()
    setting = spark.conf.get(SHUFFLE_CLEANUP)
    assert len(stored(spark.range(1000).repartition(3, "id"), "numbers").collect()) == 1000  # a count would shuffle too
    for _ in range(50):  # they are removed in the background
        if not (left := shuffle_files() - before):
            break
        time.sleep(0.1)
    assert not left and during == ["true"] and spark.conf.get(SHUFFLE_CLEANUP) == setting


def test_white_space_around_lines_does_not_count(documents, prose):
    line = prose(1, 6)
    rows = [(1, f"{line}\nend"), (2, f"\t{line}\r\nother"), (3, f"\u00a0{line} \t\nthird")]
    result = {row.doc_id: row.text for row in line_dedup.without_repeated_lines(documents(rows)).collect()}
    assert result == {1: rows[0][1], 2: "other", 3: "third"}


def test_long_lines_may_differ_by_the_same_share(documents, prose):
    # A made-up paragraph and a copy of it with 4% of its words changed.
    line = prose(1, 1500)
    rows = [(1, line), (2, edited(line, 60, 1))]
    assert len(line) > 8000
    result = {row.doc_id: row.text for row in line_dedup.without_repeated_lines(documents(rows)).collect()}
    assert result == {1: line, 2: ""}


def test_unmarked_pages_lose_shared_lines(spark):
    # Invented pages of one host; "Site name" and "Contact us" are its template.
    page = "<div>Site name</div><div>{}</div><div>Contact us</div>"
    rows = [(1, "http://a.example/1", page.format("First &amp; only")), (2, "http://a.example/2", page.format("Second\n  text")),
            (3, "http://b.example/1", "<nav>menu</nav><article><h1>T</h1><p>Body<br>end<p>More</article><footer>f</footer>"),
            (4, None, None), (5, "not a url", "<p>alone</p>")]
    result = {row.page_id: row for row in page_text.page_report(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert {i: row.text for i, row in result.items()} == {
        1: "First & only", 2: "Second text", 3: "T\n\nBody end\n\nMore", 4: "", 5: "alone"}


def test_articles_lose_only_lines_of_the_whole_host(spark, prose):
    # Invented articles of one host: all invite to subscribe, and some share a passage. Two are copies under other URLs.
    texts = [[prose(i, 9), *(["A shared passage"] if i % 3 else []), prose(i + 50, 9), prose(i + 90, 9)] for i in range(12)]
    texts += texts[:2]
    rows = [(i, f"http://a.example/{i:02}", "<article>" + "".join(f"<p>{x}</p>" for x in [*own, "Get our letter"]) + "</article>")
            for i, own in enumerate(texts)]
    rows.append((99, "http://b.example/", "<article><p>Get our letter</p></article>"))
    result = page_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {row.page_id: row.text for row in result} == {
        **{i: "\n\n".join(own) for i, own in enumerate(texts)}, 99: "Get our letter"}


@pytest.mark.parametrize("html, text", [
    ('<div class="content no-sidebar"><article><p>Body</p></article></div>', "Body"),
    ('<div class="sidebar"><article><p>Body</p></article></div><p>Site</p>', "Body"),
    ('<div class="sidebar"><article>Teaser</article></div><main><p>Body</p></main>', "Body"),
    ('<form action="/"><p>Title</p><p>Body</p><select><option>x</select></form><p>Site</p>', "Title\n\nBody\n\nSite"),
    ('<form><p>Find</p></form><p>A longer body</p>', "A longer body"),
    ('<form><article><p>Body</p><form>Sign up</form></article></form>', "Body"),
    ('<article><section id="market-share"><h2 id="search">Shares</h2></section><div class="ad-slot">Buy</div></article>', "Shares"),
    ('<p>Body</p><div class="comments"><article>First!</article></div>', "Body")])
def test_wrappers_and_headings_keep_their_text(html, text):
    assert "\n\n".join(page_text.page_lines(html)[0]) == text


def test_shared_lines_are_a_longest_common_subsequence():
    source = random.Random(4)
    for _ in range(300):
        a, b = (np.array([source.randint(0, 4) for _ in range(source.randint(0, 9))], dtype=np.int64) for _ in "ab")
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        found = page_text.shared_lines(a, b)
        rest = iter(b.tolist())
        assert len(found) == table[-1, -1] and all(a[i] in rest for i in found)


def test_scores_separate_held_out_documents(spark, documents, prose):
    rows = [(i, prose(i, 60) if i % 2 else " ".join(f"{x}$$$" for x in prose(i, 60).split())) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    result = quality_ranking.rank_quality(documents([*rows, (900, None)]), labels).collect()
    assert len(result) == 301
    assert all(row.predicted == row.doc_id % 2 for row in result if 200 <= row.doc_id < 300)
    assert {row.score for row in quality_ranking.rank_quality(documents(rows), labels.where("quality = 1")).collect()} == {0.5}


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_all_labelled_documents_are_learnt_from(spark, documents, prose):
    # Made-up documents; a few of the poor ones are poor in a way of their own, which only they can teach.
    rows = [(i, prose(i, 4) if i % 2 else f"{prose(i, 4)} $$$") for i in range(9000)]
    labels = [(i, i % 2) for i in range(9000)]
    first = spark.createDataFrame(labels, "doc_id bigint, quality int").where("quality = 0").orderBy(F.xxhash64("doc_id"), "doc_id")
    rare = {row.doc_id for row in first.collect()[4000:]}
    rows = [(i, f"{prose(i, 4)} @@@") if i in rare else (i, text) for i, text in rows]
    new = [(10_000 + i, f"{prose(10_000 + i, 4)} @@@") for i in range(40)]
    result = quality_ranking.rank_quality(
        documents(rows + new), spark.createDataFrame(labels, "doc_id bigint, quality int")).where("doc_id >= 10000").collect()
    assert len(result) == 40 and not any(row.predicted for row in result)


def test_token_store_round_trip(spark, documents, odd_rows, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = [*odd_rows, (42, "end <|ENDOFTEXT|> and <|endoftext|>."),
            (40, "It's 'tis dogs'. (Word). WORD, wOrd². İxΣ. a.b.! \"x\"."), (41, "x\r\ny z")]
    token_store.write_store(documents(rows), f"{scratch}/store", file)
    stored = token_store.read_store(spark, f"{scratch}/store").orderBy("start").collect()
    expected = {zlib.crc32(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], dtype="<u4").tobytes())
                for _, t, *_ in rows}
    assert len(stored) == len(rows) and {zlib.crc32(bytes(row.ids)) for row in stored} == expected
    assert [row.start for row in stored] == [sum(x.n_tokens for x in stored[:i]) for i in range(len(stored))]
    [one] = token_store.read_store(spark, f"{scratch}/store", [40]).collect()
    assert one.doc_id == 40 and bytes(one.ids) in {bytes(row.ids) for row in stored if row.doc_id == 40}


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_pieces_equal_the_library(documents, odd_rows):
    import sentencepiece

    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    source = random.Random(5)
    rows = [*odd_rows, *((100 + i, "".join(source.choice("  ▁aethinosrld.,\n\t0é中\U0001f600") for _ in range(40)))
                         for i in range(400))]
    result = piece_encoding.encode(documents(rows), file).collect()
    expected = sorted(library.encode(text or "") for _, text, *_ in rows)
    assert sorted(row.ids for row in result) == expected
    assert all(row.decoded == library.decode(row.ids) for row in result)


@pytest.mark.parametrize("operator", [
    secret_scan.secret_report, quality_rules.judge, quality_rules.good_documents, exact_dedup.find_copies,
    mixing.mix_report, mixing.in_training_order, near_dedup.near_duplicates, line_dedup.without_repeated_lines])
def test_empty_table_gives_no_rows(documents, operator):
    assert operator(documents([])).count() == 0


@pytest.mark.parametrize("operator", [
    quality_rules.good_documents, line_dedup.without_repeated_lines, near_dedup.one_of_each_group, mixing.in_training_order])
def test_other_columns_may_have_any_name(documents, prose, operator):
    extra = ["id", "key", "text_key", "gone", "position", "positions", "at", "words", "size", "_key", "_id", "bucket", "node", "N_LINES"]
    docs = documents([(i, prose(i % 9, 70)) for i in range(12)])
    plain = operator(docs)
    result = operator(docs.selectExpr("*", *[f"doc_id as {name}" for name in extra]))
    assert sorted(map(repr, result.select(plain.columns).collect())) == sorted(map(repr, plain.collect()))
    kept = [name for name in extra if name != "N_LINES"]
    assert all(row[name] == row.doc_id for row in result.select("doc_id", *kept).collect() for name in kept)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_every_letter_before_a_mark_is_encoded_as_the_library_does():
    import struct

    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_store.WordEncoder(file.read())
    letters = [x for x in map(chr, range(33, 0x3000)) if x.isalpha()]
    words = [f"{letter}{mark}" for letter in letters for mark in (".", "!?")]
    for word, coded in zip(words, encoder.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
        assert encoder.encode(word) == struct.pack(f"<{len(coded.ids)}I", *coded.ids), word


def test_credentials_of_made_up_text_follow_the_patterns():
    """Every hit of the plain expressions that is long enough, and no other; the text is random and holds no real credential."""
    plain = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                                   re.IGNORECASE | re.ASCII), 2, 6),
             ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile(r"[0-9a-f]+"), 0, 24)]
    source = random.Random(5)
    pieces = ["token", "Secret", "PASSWD", "password", "api_key", "ApiKey", "apkey", "AKIA", "AKIA" + "Q7" * 8, "AKIA" + "Q" * 15, "0af3" * 6,
              "0af3" * 5, "9", "b", "G", ":", "=", " ", "'", '"', "\n", "\u212a", "\u017f", "\u0130"]
    kinds = set()
    for _ in range(3000):
        text = "".join(source.choices(pieces, k=source.randint(0, 25)))
        expected = [(kind, m.start(), m.end(), m.group(group)) for kind, pattern, group, least in plain
                    for m in pattern.finditer(text) if len(m.group(group)) >= least]
        found = secret_scan.fixed_matches(text)
        assert sorted(found) == sorted(expected)
        kinds |= {x[0] for x in found}
    assert kinds == {"assign", "access", "hex"}


def test_likelihoods_stop_below_a_limit():
    format_ = secret_scan.Automaton(["ab12", "ab34", "cd12", "cd56"] * 20)
    for value in ("", "ab12", "cd34", "hello world", "ab12ab12"):
        exact = format_.log_likelihood(value)
        assert format_.log_likelihood(value, exact) == exact
        assert exact <= format_.log_likelihood(value, exact + 2) < exact + 2
    assert format_.log_likelihood("hello world", -1) > format_.log_likelihood("hello world")  # it didn't read to the end
