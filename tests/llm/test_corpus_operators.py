"""Corpus operators against plain Python on small invented documents, odd rows included."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from berth.llm import decontaminate, lexicon, mixing, ngram_join, quality_classifier, quality_rules, queries, token_counts, token_records, toxicity, url_filter, warc_derivatives
from berth.sources.store import shared_folder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
COLUMNS = "doc_id long, text string, source string, hash long, n long"


def _sentence(rng, n):
    return " ".join(rng.choice(["the", "Ship", "été", "grain", "it's", "42", "harbour", "quay,", "crane."]) + str(rng.randrange(9)) * rng.randrange(2) for _ in range(n))


def _texts():
    rng = random.Random(5)
    base = _sentence(rng, 120).split(" ")
    near = base[:60] + ["changed"] + base[61:]
    odd = [None, "", " ", "one", "Two words", "\u00a0 \t\n  x  ", "a<|endoftext|>b", "tail  ", "nul\x00byte", "日本語 テキスト", "x" * 5000, _sentence(rng, 20000)]
    return [" ".join(base), " ".join(near), re.sub("[a-z]", lambda m: m[0].upper(), " ".join(base)), *odd, *(_sentence(rng, rng.randrange(3, 200)) for _ in range(25))]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The columns `hash` and `n` clash with names that the operators use inside.
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}", 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_token_records_round_trip(spark, docs, texts, empty):
    folder = shared_folder(spark, "test-records")
    token_records.write_token_records(docs, folder, TOKENIZER)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for row in token_records.read_token_records(spark, folder).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    folder = shared_folder(spark, "test-records")
    token_records.write_token_records(empty, folder, TOKENIZER)
    assert token_records.read_token_records(spark, folder).count() == 0


def test_damaged_record_is_refused():
    record = bytearray(token_records.frame(b"payload"))
    assert token_records.unframe(bytes(record)) == (b"payload", len(record))
    for at in (2, 14):
        damaged = record.copy()
        damaged[at] ^= 1
        with pytest.raises(token_records.CorruptRecord):
            token_records.unframe(bytes(damaged))


@pytest.mark.parametrize("frequent", [5, 100_000])
def test_token_counts(docs, texts, empty, frequent):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, TOKENIZER, frequent_pieces=frequent).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(empty, TOKENIZER).count() == 0


def test_quality_counts(docs, texts, empty):
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, docs.where("doc_id > 20")).collect()}
    for i, text in enumerate(texts):
        words = _words(text)
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        uses = Counter(triples)
        repeated = {k + j for k, t in enumerate(triples) if uses[t] > 1 for j in range(3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert not (rows[i].kept and len(words) < 50)
    assert quality_rules.apply_quality_rules(empty, empty).count() == 0


def test_quality_rules_count_every_trusted_document(spark, tmp_path):
    table = spark.range(6000).selectExpr("id as doc_id", "concat('crate ', id % 700, ' of grain ', id % 11) as text", "int(id % 10 > 0) as quality")
    table.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    table.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    ratios = {r.doc_id: r.log_ratio for r in queries.document_quality_rules(spark, str(tmp_path)).collect()}
    expected = quality_rules.apply_quality_rules(table, table.where("quality = 1")).collect()
    assert ratios == {r.doc_id: pytest.approx(r.log_ratio, abs=1e-12) for r in expected}


def test_few_trusted_ids_leave_texts_where_they_are(spark, tmp_path, monkeypatch):
    table = spark.range(50).selectExpr("id as doc_id", "'crate of grain' as text", "int(id % 10 > 0) as quality")
    table.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    table.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(quality_rules, "apply_quality_rules", lambda docs, trusted: trusted)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        for most, shuffled in ((queries.MOST_BROADCAST_IDS, False), (0, True)):
            monkeypatch.setattr(queries, "MOST_BROADCAST_IDS", most)
            trusted = queries.document_quality_rules(spark, str(tmp_path))
            assert ("hashpartitioning" in trusted._jdf.queryExecution().executedPlan().toString()) == shuffled
            assert trusted.count() == 45
    finally:
        spark.conf.set(limit, before)


def test_similar_documents(docs, texts, empty):
    def members(text):
        words = _words(_low(text))
        return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())

    sets, parent = [members(t) for t in texts], list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 90 * len(x | y):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_similar(docs).collect()}
    assert got == {i: (len(s), parent[i]) for i, s in enumerate(sets)}
    assert len({parent[0], parent[1], parent[2]}) == 1
    assert ngram_join.link_similar(empty).count() == 0


def test_benchmark_passages(spark, docs, texts):
    items = [(1, " ".join(_words(texts[0])[20:45])), (2, "two WORDS"), (3, None), (4, ""), (1, " ".join(_words(texts[0])[20:45]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item, text in items:
        words = re.findall(pattern, _low(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    for row in decontaminate.find_benchmark_passages(docs, benchmark).collect():
        words, hit, found = re.findall(pattern, _low(texts[row.doc_id])), set(), set()
        for i in range(len(words)):
            for size in (2, 10):
                run = tuple(words[i : i + size])
                if own := windows.get(run):
                    hit |= set(range(i, i + len(run)))
                    found |= own
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))
    longest = decontaminate.find_benchmark_passages(docs, benchmark).where("doc_id = 0").first()
    assert longest.longest_match == len(re.findall(pattern, _low(items[0][1])))
    assert decontaminate.remove_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_mix_reaches_targets(docs, texts, empty):
    rows = mixing.mix_sources(docs, block_words=50, shards=4).collect()
    assert len(rows) == len(texts)
    assert all(r.mix_size == len(_words(texts[r.doc_id])) and len(r.mix_shards) <= 2 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.mix_size * len(r.mix_shards) for r in own) - own[0].mix_target) <= max(r.mix_size for r in own)
    again = mixing.mix_sources(docs.repartition(5), block_words=50, shards=4).collect()
    assert {r.doc_id: r.mix_shards for r in rows} == {r.doc_id: r.mix_shards for r in again}
    assert mixing.mixed_documents(docs, shards=4).columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_targets_and_quota():
    assert mixing.share_targets([100, 100, 100], [5, 2, 1], 450, 2) == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    quota = [mixing.shard_quota([7, 30, 0], 5, shard, 1) for shard in range(5)]
    assert [sum(q[s][1] for q in quota) for s in range(3)] == [7, 30, 0]
    assert max(sum(n for _, n in q) for q in quota) <= 8
    assert [first for first, _ in (q[1] for q in quota)] == [sum(q[1][1] for q in quota[:i]) for i in range(5)]


def test_lexicon_finds_every_word_one_edit_away():
    terms = ["scoundrel", "knave", "rat"]
    automaton = lexicon.build_automaton(terms)
    classes = lexicon.letter_classes(automaton)
    rng = random.Random(3)
    words = ["Scoundrel", "scondrel", "scooundrel", "scoundrel", "kxave", "nave", "knavex", "rat", "rot", "knv", "été"]
    words += ["".join(rng.choice("knave") for _ in range(rng.randrange(3, 7))) for _ in range(500)]

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    data = " ".join(words).encode()
    hits = lexicon.find_terms(lexicon.Texts(np.frombuffer(data, np.uint8), np.array([0, len(data)])), automaton, classes)
    got = {" ".join(words)[a:b].lower() for a, b in zip(hits.starts, hits.ends)}
    assert got == {w.lower() for w in words if any(edits(w.lower(), t) <= (len(t) >= lexicon.MIN_FUZZY_LENGTH) for t in terms)}


def test_lexicon_finds_disguised_and_chinese_terms():
    # Invented spellings; "knave", "scoundrel", "oaf" and a repeated Chinese word for "villain" stand for insults.
    automaton = lexicon.build_automaton(["knave", "scoundrel", "oaf", "坏蛋坏蛋坏"])
    rows = ["a kn4ve, (sc*undrel's) o@f", "knave's kn", "4ve k n4ve sco undrel 4.5 o", "你好。坏蛋坏蛋坏！", "坏蛋坏人坏 it's"]
    data = [row.encode() for row in rows]
    texts = lexicon.Texts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    hits = lexicon.find_terms(texts, automaton, lexicon.letter_classes(automaton))
    assert [(r, rows[r][a:b], e) for r, a, b, _, e in zip(*(x.tolist() for x in hits))] == [
        (0, "kn4ve", 2), (0, "sc*undrel", 2), (0, "o@f", 2), (1, "knave", 0), (3, "坏蛋坏蛋坏", 0), (4, "坏蛋坏人坏", 1),
    ]


def test_quoted_insults_weigh_less(spark):
    # Invented sentences; "knave" stands for an insult.
    rows = [(i, f"note {i} {chr(97 + i % 26) * 3} " + ("you knave" if i % 2 else "good day"), i % 2) for i in range(40)]
    train = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    terms = toxicity.learn_toxic_terms(train.drop("toxic"), train.select("doc_id", "toxic"))
    cases = spark.createDataFrame([(1, "Go away, you knave!"), (2, "go away you knaves"), (3, 'He said "knave" in the play.'), (4, "A fine morning."), (5, None), (6, ""), (7, "Go away, you kn*ve!")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(cases, terms).collect()}
    assert score[7] > 0.7
    assert score[1] > 0.7 > score[3] > score[4] == score[5] == score[6] == 0
    assert toxicity.score_toxicity(cases.limit(0), terms).count() == 0


def test_toxic_terms_keep_the_share_of_all_labels(spark, monkeypatch):
    # Invented texts; "knave" stands for an insult. "harvest" is in all 100 toxic texts and in 112 of 900 clean ones.
    monkeypatch.setattr(toxicity, "MOST_LABELLED", 100)
    rng = random.Random(5)
    rows = [(i, _sentence(rng, 40) + (" knave harvest" if i < 100 else " harvest" if i % 8 == 0 else ""), int(i < 100)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    terms = toxicity.learn_toxic_terms(table.drop("toxic"), table.select("doc_id", "toxic"))
    cases = spark.createDataFrame([(1, "a good harvest"), (2, "you knave")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(cases, terms).collect()}
    assert score[1] == 0 and score[2] > 0.7


def test_quality_neighbours(spark):
    rng = random.Random(2)
    good = [(i, _sentence(rng, 80), 1) for i in range(60)]
    bad = [(100 + i, " ".join(w + "###" for w in _sentence(rng, 80).split()), 0) for i in range(60)]
    table = spark.createDataFrame([*good, *bad, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    labels = table.where("doc_id % 2 = 0").select("doc_id", "quality")
    known = quality_classifier.fit_neighbours(table.drop("quality"), labels)
    rows = quality_classifier.score_quality(table, known).collect()
    assert len(rows) == 122 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.doc_id < 100) for r in rows if r.doc_id < 900)


def test_url_verdicts(spark):
    urls = ["https://WWW.Shop.net/en/1?q#f", "http://a.example.net/en/x", "https://spam-farm.example.org/fr/9", "https://spam-farm.example.org/en/9", "https://library.example.org/en/9", "no scheme", None, "x://h?p://q/r"]
    rules = [url_filter.UrlRule("block", "net"), url_filter.UrlRule("allow", "example.net", "/en/"), url_filter.UrlRule("allow", "org", "/fr/")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages, rules, url_filter.train_url_model(url_filter.stated_labels(spark))).orderBy("page_id").collect()
    assert [(r.host, r.path) for r in rows] == [
        ("www.shop.net", "/en/1"), ("a.example.net", "/en/x"), ("spam-farm.example.org", "/fr/9"), ("spam-farm.example.org", "/en/9"),
        ("library.example.org", "/en/9"), ("", ""), ("", ""), ("h", ""),
    ]
    assert [r.rule for r in rows[:5]] == ["net/", "example.net/en/", "org/fr/", None, None]
    assert [r.verdict for r in rows[:5]] == ["block", "allow", "allow", "block", "allow"]


def test_warc_derivatives(spark):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Tea &amp; cake</p><script>x()</script><p>at  five</p>"
    response = warc_derivatives.build_record("response", [("WARC-Record-ID", "<urn:a>"), ("WARC-Target-URI", "http://h/")], page)
    other = warc_derivatives.build_record("request", [("WARC-Record-ID", "<urn:b>")], b"GET / HTTP/1.1\r\n\r\n")
    rows = spark.createDataFrame([(1, bytearray(response)), (2, bytearray(other)), (3, bytearray(b"junk")), (4, None), (5, bytearray(response[:-30]))], "id long, record binary")
    made = {(r.id, r.kind): r for r in warc_derivatives.build_derivatives(rows, "id").collect()}
    assert set(made) == {(1, "metadata"), (1, "conversion"), (3, "invalid"), (4, "invalid"), (5, "invalid")}
    assert made[1, "conversion"].text == "Tea & cake\nat five"
    for kind in ("metadata", "conversion"):
        _, fields, rest = warc_derivatives.split_headers(bytes(made[1, kind].record))
        block = rest[: int(warc_derivatives.header(fields, "Content-Length"))]
        assert warc_derivatives.header(fields, "WARC-Refers-To") == "<urn:a>"
        assert warc_derivatives.header(fields, "WARC-Block-Digest") == warc_derivatives.digest(block)
    assert warc_derivatives.digest(page) in made[1, "metadata"].record.decode()
