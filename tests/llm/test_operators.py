"""Corpus operators against brute-force versions, round trips and held-out accuracy, on rows built here."""

import base64
import gzip
import hashlib
import io
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from sparkwell.context import new_output_dir
from sparkwell.llm import bpe, components, decontaminate, main_text, order_minhash, personal_data, ppm, quality, simhash, urls, warc

ODD_TEXTS = [None, "", " ", "a", "Ünï cödé ☃ 🎉 text", "two  spaces\n\n and\tmore", "x" * 5000, "same text here", "same text here"]


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(("th", "er", "on", "an", "re", "st"), k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD_TEXTS + [words(seed, 40 + seed) for seed in range(30)]
    texts += [words(3, 43) + " more", words(3, 43).replace("th", "TH", 1)]
    return spark.createDataFrame([(i * 3 - 5, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)


def test_tokens_equal_the_public_encoder_and_decode_to_the_text(spark, docs, rank_path):
    with open(rank_path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.with_token_digests(docs, bpe.rank_lines(spark, rank_path)).collect()
    for row in rows:
        text = row.text or ""
        assert row.token_ids == public.encode_ordinary(text)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert len(rows) == docs.count()


def test_near_duplicate_groups_equal_all_pairs(spark, docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    group = {row.doc_id: row.doc_id for row in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                if ((a.print ^ b.print) & (2**64 - 1)).bit_count() <= 2 and group[a.doc_id] > group[b.doc_id]:
                    group[a.doc_id], changed = group[b.doc_id], True
    assert {row.doc_id: row.component_id for row in rows} == group


def test_crowded_buckets_find_the_same_links():
    rng = np.random.default_rng(1)
    prints = np.unique(rng.integers(0, 2**12, 900, np.uint64))
    bucket = np.zeros(len(prints), np.int64)
    found = set(zip(*(x.tolist() for x in simhash._bucket_links(prints, bucket, 2))))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    assert found == {(a, b) for a, b in np.argwhere(near).tolist() if a < b}


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100)]
    found = components.smallest_reachable(spark.createDataFrame(links, "src long, dst long")).collect()
    assert {row.node: row.root for row in found} == {**dict.fromkeys(range(1, 41), 0), 101: 100, 102: 100}


def test_language_model_equals_a_direct_count(spark, docs):
    learn = F.col("doc_id") % 2 == 0
    rows = ppm.ppm_scores(docs, learn, F.pmod(F.hash("doc_id"), F.lit(3))).collect()
    texts = {row.doc_id: (row.text or "").encode() for row in docs.collect()}
    train = [text for doc_id, text in texts.items() if math.fmod(doc_id, 2) == 0]
    counts = Counter(word for text in train for word in ppm.words(text))
    follow: dict[bytes, Counter] = {}
    edge = bytes([ppm.EDGE])
    for text in train:
        data = edge * ppm.ORDER + text + edge
        for at in range(ppm.ORDER, len(data)):
            for length in range(ppm.ORDER + 1):
                follow.setdefault(data[at - length : at], Counter())[data[at]] += 1

    def score(text: bytes) -> float:
        data, total = edge * ppm.ORDER + text + edge, 0.0
        for at in range(ppm.ORDER, len(data)):
            out: set[int] = set()
            for length in range(ppm.ORDER, -1, -1):
                seen = {s: n for s, n in follow.get(data[at - length : at], {}).items() if s not in out}
                if data[at] in seen:
                    total += math.log10((seen[data[at]] - 0.5) / sum(seen.values()))
                    break
                if seen:
                    total += math.log10(0.5 * len(seen) / sum(seen.values()))
                    out |= set(seen)
            else:
                total -= math.log10(256 - len(out))
        return total

    assert len(rows) == len(texts)
    unit = sum(counts.values()) + len(counts) + 1
    for row in rows:
        text = texts[row.doc_id]
        assert row.score == pytest.approx(score(text), rel=1e-4)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / unit) for w in ppm.words(text)))


def test_order_fingerprints_fall_with_edits_and_moves():
    text = words(1, 400)
    middle = len(text) // 2
    own = order_minhash.fingerprint(text)
    near, half, moved, other = (
        (own == order_minhash.fingerprint(x)).mean()
        for x in (text[:50] + "!" + text[50:], text[:middle] + words(2, 200), text[middle:] + text[:middle], words(5, 400))
    )
    assert near > 0.8 > half > other and near > moved
    assert (own == order_minhash.fingerprint(str(text))).all()


def test_next_row_follows_the_key_and_wraps(spark, docs):
    rows = order_minhash.with_next_row(docs, "doc_id", ["doc_id", "text"]).collect()
    ids = sorted(row.doc_id for row in docs.collect())
    assert {row.doc_id: row.following.doc_id for row in rows} == dict(zip(ids, ids[1:] + ids[:1]))


def test_benchmark_items_are_found_and_clean_texts_left_alone(spark):
    items = [(i, f"{words(100 + i, 25)}. {words(200 + i, 8)}.") for i in range(30)] + [(99, None), (98, "")]
    held = [(i, f"{words(i, 300)} {text} {words(i + 50, 90)}") for i, text in items[:30]]
    edited = [(1000, words(1, 90) + " " + items[4][1].replace(" ", " new ", 1))]
    clean = [(2000 + i, words(900 + i, 400)) for i in range(20)] + [(3000, None), (3001, "")]
    docs = spark.createDataFrame(held + edited + clean, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select("doc_id", F.explode(decontaminate.leaks(docs, bench)("text")).alias("x")).select("doc_id", "x.item_id").collect()
    assert {tuple(row) for row in found} == {(i, i) for i in range(30)} | {(1000, 4)}


def test_one_changed_word_in_a_short_answer_hides_no_item():
    answers = {1: "blue", 2: "north of the old harbour", 3: "they left before the winter came"}
    index = decontaminate.BenchmarkIndex([(i, f"{words(i, 40)}. {answer}.") for i, answer in answers.items()])

    def found(item: int, answer: str) -> list[int]:
        return [row["item_id"] for row in index.find(f"{words(50, 30)} {words(item, 40)}. {answer}. {words(51, 30)}")]

    assert found(1, "blue") == found(1, "green") == [1]
    assert found(2, answers[2]) == found(2, "north of an old harbour") == [2]
    assert found(3, answers[3]) == [3] and found(3, "nobody knows") == []


def test_block_search_equals_scoring_every_item():
    items = [(i, words(i, 20)) for i in range(50)]
    index = decontaminate.BenchmarkIndex(items)
    for seed in range(40):
        query = {index.word_ids.get(word, 0) for word in words(seed, 20 + seed).split()}
        for block in range(index.most.shape[1]):
            every = Counter()
            for (at, word), rows in index.postings.items():
                if at == block and word in query:
                    for item, score in rows:
                        every[item] += score
            assert {item for item, _ in index.search(query, block, 0.4)} == {item for item, score in every.items() if score >= 0.4}


def test_url_rules_and_classifier(spark):
    # Made-up addresses for the test.
    labelled = [(f"https://{name}{i}.example.net/a", int(name in ("casino", "pills"))) for name in ("casino", "pills", "garden", "river") for i in range(8)]
    model = urls.fit_url_classifier(spark.createDataFrame(labelled, "url string, blocked int"))
    cases = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://x.org/en/12#t": ("x.org", "/en/12", "org/", "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", "com/de/", "block"),
        "https://casino77.example.net/b": ("casino77.example.net", "/b", None, "block"),
        "https://river77.example.net/b": ("river77.example.net", "/b", None, "allow"),
        "no scheme": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    for row, expected in zip(sorted(urls.judge_urls(pages, model).collect()), cases.values()):
        assert (row.host, row.path, row.rule) == expected[:3]
        assert expected[3] in (None, row.verdict)


def test_archives_round_trip_with_revisits(spark):
    large = "é" * 600
    html = [None, "", "small", "small", large, large, large, "<p>\r\n\r\nWARC/1.1</p>" * 80]
    pages = spark.createDataFrame([(i, f"http://a/{i}", text) for i, text in enumerate(html)], "page_id long, url string, html string")
    found = warc.archive_pages(pages.repartition(3), new_output_dir(spark, "warc"), "2024-01-01T00:00:00Z").collect()
    by_id = {int(re.search(r"\d+", row.record_id)[0]): row for row in found}
    assert len(found) == len(html)
    for i, text in enumerate(html):
        payload, row = (text or "").encode(), by_id[i]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "<urn:page:6>") if i in (4, 5) else ("response", None))


def test_cut_archives_are_an_error():
    packed = warc.record(1, "http://a", b"text", hashlib.sha1(b"text").hexdigest(), None, "2024-01-01T00:00:00Z")
    whole = gzip.compress(packed * 3)
    assert list(warc.records(warc.inflated(io.BytesIO(whole)))) == [packed] * 3
    with pytest.raises(ValueError):
        list(warc.records(iter([packed[:-9]])))


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body><nav><ul><li><a>Home</a></ul></nav>
    <div class="ad">Buy</div><article><h1>Head &amp; line</h1><p><b>One<br>two<p>Be.</p><aside>Side</aside><p>Last&nbsp;  words</p>
    <form>Name</form></article><div id="comments"><p>First!</p></div><footer>&copy;</footer>"""
    assert main_text.main_text(page) == "Head & line\n\nOne two\n\nBe.\n\nLast words"
    plain = f"<div><a>One</a><a>Two</a></div><nav>x</nav><div><p>{words(1, 80)}</p><p>Short.</p></div><nav>y</nav><div><a>Z</a></div>"
    assert main_text.main_text(plain) == f"{words(1, 80)}\n\nShort."
    assert main_text.main_text('<article><p class="notice"><b>Out<p>In</article>') == "In"
    assert main_text.main_text("") == main_text.main_text("<p>") == main_text.main_text("<script>x") == ""


def test_main_text_goes_on_after_adverts_and_long_paragraphs():
    paragraphs = [words(seed, 100)[:500].strip() for seed in range(6)]
    body = [f"<p>{text}</p>" for text in paragraphs]
    advert = '<div class="ad"><a>Buy</a></div>'
    assert main_text.main_text("".join(body[:5]) + advert + body[5]) == "\n\n".join(paragraphs)
    long = words(7, 20_000)
    assert main_text.main_text(f"<p>{long}</p>{advert}{body[0]}{advert}{body[1]}") == "\n\n".join([long, *paragraphs[:2]])
    menu = "<nav>" + "<li><a>Link</a></li>" * 200 + "</nav>"
    assert main_text.main_text(body[0] + menu + body[1]) == "\n\n".join(paragraphs[:2])


@pytest.mark.parametrize("name", ["content with-sidebar", "post comments-open", "no-ads", "has-comments wide"])
def test_main_text_stays_in_wrappers_named_for_the_layout(name):
    story = f"{words(1, 80)}\n\n{words(2, 80)}"
    inside = "".join(f"<p>{text}</p>" for text in story.split("\n\n"))
    assert main_text.main_text(f'<div class="{name}">{inside}<div class="comments-list"><p>{words(3, 80)}</p></div></div>') == story


@pytest.mark.parametrize("broken", ["<![foo[ bar", "<![foo[ bar>", "<![CDATA[ x", "<!ELEMENT br EMPTY>", "<!", "<!-", "</", "<p a='", "<![if !IE]>", "&#xFFFFFFFF;"])
def test_main_text_survives_malformed_markup(broken):
    story = words(1, 80)
    assert main_text.main_text(f"<p>{story}</p>{broken}").startswith(story)
    assert isinstance(main_text.main_text(f"<p>a</p>{broken}<p>{story}</p>{broken}{broken}"), str)


@pytest.mark.parametrize("tags", ["<b>", "<i></b>", "<p><b>", "<div>", "<li><a href=x>"])
def test_main_text_takes_unclosed_tags_in_linear_time(tags):
    def seconds(count: int) -> float:
        start = time.process_time()
        assert main_text.main_text(tags * count + "<p>" + words(1, 80)).endswith(words(1, 80))
        return time.process_time() - start

    seconds(100)
    assert seconds(60_000) < 40 * max(seconds(6_000), 0.02)


def test_encoder_memory_is_bounded_and_ids_stay_right(rank_path, monkeypatch):
    with open(rank_path, "rb") as file:
        lines = file.read()
    own, limit = bpe.Vocabulary(lines), 40_000
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", limit)
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    rng = random.Random(4)
    for _ in range(30):
        texts = ["".join(rng.choices(("ab", "  ", " ", "\n", "\t ", "é", " x", "'s", "\u3000", "\x1c", "\x85", "7", "y" * 90), k=60)) for _ in range(20)]
        assert own.encode(texts).to_pylist() == [public.encode_ordinary(text) for text in texts]
        assert own.known_bytes <= limit and all(len(part) <= bpe.LONGEST_REMEMBERED for part in own.known)


def test_encoder_learns_a_common_word_once(rank_path, monkeypatch):
    with open(rank_path, "rb") as file:
        own = bpe.Vocabulary(file.read())
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 40_000)
    learned, learn = [], own._learn
    monkeypatch.setattr(own, "_learn", lambda parts: (learned.extend(parts), learn(parts)))
    for call in range(60):
        own.encode([f"begin commonplace {' '.join(f'rare{call}x{i}' for i in range(20))}"])
    assert len(learned) > 1200 and learned.count("commonplace") == 1


def test_article_marks_add_to_the_ratio_only():
    story, more = words(1, 80), words(2, 80)
    cards = "".join(f'<article><h3><a href="/{i}">Card {i}</a></h3></article>' for i in range(4))
    assert main_text.main_text(f"<div><p>{story}</p><p>{more}</p></div>{cards}") == f"{story}\n\n{more}"
    links = "".join(f'<li><a href="/{i}">More {i}</a></li>' for i in range(5))
    page = f'<article><h1><a href="/">Title</a></h1><p>{story}</p><ul>{links}</ul><p>{more}</p><p>Short.</p></article>'
    assert main_text.main_text(page) == f"Title\n\n{story}\n\n{more}\n\nShort."
    assert main_text.main_text(f"<ul>{links}</ul>").startswith("More 0")


def test_quality_on_held_out_texts(spark):
    rows = [(words(i, 60), 1) for i in range(300)] + [(words(i, 60).replace(" ", "### $$$"), 0) for i in range(300)] + [(None, 1), ("", 0)]
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, quality int")
    model = quality.fit_quality(labelled.select("doc_id", "text"), labelled.select("doc_id", "quality"))
    new = [(words(i, 50), 1) for i in range(400, 440)] + [(words(i, 50).replace(" ", "### $$$"), 0) for i in range(400, 440)]
    scores = spark.createDataFrame(new, "text string, quality int").select(quality.quality_score(model, F.col("text")), "quality").collect()
    assert np.mean([(score >= 0.5) == bool(label) for score, label in scores]) > 0.95
    odd = spark.createDataFrame([(text,) for text in ODD_TEXTS], "text string")
    assert all(0 <= row[0] <= 1 for row in odd.select(quality.quality_score(model, F.col("text"))).collect())


def test_quality_learns_from_different_texts_and_from_all_of_each(spark):
    texts = spark.createDataFrame([(i, words(i, 20), i % 2) for i in range(40)], "i long, text string, quality int")
    copies = texts.join(spark.range(400).withColumnRenamed("id", "copy")).withColumn("doc_id", F.expr("i * 400 + copy"))
    sample = quality.labelled_sample(copies.select("doc_id", "text"), copies.select("doc_id", "quality")).collect()
    assert sorted(map(tuple, sample)) == sorted((words(i, 20), i % 2) for i in range(40))
    start = words(1, 2000)
    tails = [(words(i, 60), 1) for i in range(100, 160)] + [(words(i, 60).replace(" ", "### $$$"), 0) for i in range(100, 160)]
    long = spark.createDataFrame([(i, f"{start} {tail}", label) for i, (tail, label) in enumerate(tails)], "doc_id long, text string, quality int")
    model = quality.fit_quality(long.select("doc_id", "text"), long.select("doc_id", "quality"))
    assert b"### $$$" in model.bad and b"### $$$" not in model.good


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_pattern_spans_equal_the_plain_patterns():
    rng = random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choices("a1@.+- 25(_%x", k=rng.randint(1, 40)))
        plain = []
        for kind, pattern in PATTERNS.items():
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                good = {"email": True, "ip": kind != "ip" or all(int(part) <= 255 for part in match[0].split(".")),
                        "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 8 <= len(digits) <= 15}
                if good[kind]:
                    plain.append((kind, *match.span()))
        assert personal_data.base_spans(text) == plain


def test_the_field_finds_spans_that_patterns_miss_and_all_are_masked(spark):
    # Made-up numbers, keys and addresses for the test.
    rng = random.Random(7)
    kinds = (lambda: f"u{rng.randint(1, 99)}@mail.example.com", lambda: "".join(rng.choices("123456789", k=16)),
             lambda: '"' + "".join(rng.choices("0123456789abcdef", k=40)) + '"', lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
             lambda: str(rng.randint(1, 99)))
    texts = [f"{words(i, 5)} {kinds[i % 5]()} {words(i + 1, 5)}" for i in range(200)]
    field = personal_data.fit_span_field(spark.createDataFrame([(text,) for text in texts], "text string"), 150)
    case = "mail a@b.org and 4242424242424241 key \"0a1b2c3d4e5f60718293a4b5c6d7e8f901234567\" in 12 parts"
    rows = spark.createDataFrame([(case,), (None,), ("",)], "text string").withColumn("spans", personal_data.personal_spans(field)("text"))
    found = rows.select(personal_data.masked(F.col("text"), F.col("spans"))).collect()
    assert [row[0] for row in found] == ["mail [EMAIL] and [ACCOUNT] key \"[SECRET]\" in 12 parts", None, ""]


def test_copies_take_no_place_in_the_field_sample(spark):
    # Made-up account numbers for the test.
    rng = random.Random(8)
    accounts = [f"{words(i, 5)} {''.join(rng.choices('123456789', k=14))} {words(i + 1, 5)}" for i in range(60)]
    copied = [f"{words(i, 5)} {i} {words(i + 1, 5)}" for i in range(60)]
    once = spark.createDataFrame([(text,) for text in accounts + copied], "text string")
    copies = spark.createDataFrame([(text,) for text in accounts + copied * 150], "text string")
    assert personal_data.fit_span_field(copies, 120).weights == personal_data.fit_span_field(once, 120).weights


def test_empty_tables(spark, rank_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(none).count() == 0
    assert order_minhash.with_next_row(none, "doc_id", ["text"]).count() == 0
    assert ppm.ppm_scores(none, F.lit(True), F.lit(0)).count() == 0
    assert bpe.with_token_digests(none, bpe.rank_lines(spark, rank_path)).count() == 0
    bench = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert one.select(F.size(decontaminate.leaks(one, bench)("text"))).first()[0] == 0
    model = quality.fit_quality(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int"))
    assert 0 <= one.select(quality.quality_score(model, F.col("text"))).first()[0] <= 1
    assert isinstance(model.scorer()(["x"]), pa.Array)
