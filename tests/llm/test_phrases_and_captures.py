"""Collocations, fill-in-the-middle texts and web archives against brute force on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripintent.llm import phrases
from tripintent.llm.archives import captures, page_of, read_records, write_archives
from tripintent.llm.fill_middle import fill_in_middle, restored
from tripintent.sources.storage import new_folder


def best_phrases(rows, least, top):
    found, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = [w for w in re.split("[ \t]", piece) if w]
            total[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, n in found.items():
        often = {p for p in n if len(p) > 1 and n[p] >= least}
        inside = {q for p in often if len(p) == 3 for q in (p[:2], p[1:]) if 2 * n[p] >= n[q]}
        scored = []
        for p in often - inside:
            score, k = min((1_000_000 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("trie", [50_000, 7])
def test_collocations(spark, monkeypatch, trie):
    monkeypatch.setattr(phrases, "TRIE", trie)
    rng = random.Random(1)
    words = ["a", "B", "b", "É", "é", "c.", "d", "\t", "e\nf", "漢字", "g h", "x" * 50]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(words, range(12, 0, -1), k=rng.randint(0, 60)))) for _ in range(80)]
    rows += [("fr", None), ("fr", ""), (None, None), ("es", "ola ola " * 5000)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, a int, n int").repartition(5)
    found = phrases.collocations(docs, min_count=4, per_lang=25)
    assert sorted(map(tuple, found.collect())) == best_phrases(rows, 4, 25)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_texts_are_cut_by_their_id_and_restored(spark, odd_docs):
    marked = spark.createDataFrame([(70, "has a <S> mark", 1), (71, "é漢😀\n\n", 1)], odd_docs.schema)
    many = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("Ab c,\n12 déf").alias("text"), F.lit(5).cast("long").alias("n_words"))
    docs = odd_docs.unionByName(marked).unionByName(many)
    got = Counter((r.row.doc_id, r.row.n_words, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) for r in
                  fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect())
    expected = Counter()
    for doc_id, text, other in docs.collect():
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        one, two = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        expected[doc_id, other, len(units), form, *sizes, output, text] += 1
    assert got == expected and {k[3] for k in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_captures_are_read_back_from_archives(spark):
    copy = "<p>même</p>" * 200
    # Made-up pages: copies, short ones, nulls, a repeated row, addresses with odd characters.
    rows = [(1, "https://a.example/x?y=1#z", copy), (2, None, copy), (9, "http://b.example/ü \r\nX: 1", copy), (3, "c", "short"), (4, "d", "short"),
            (5, "", None), (6, "e", "z" * 3_000_000), (None, "f", copy), (7, "g", "twice" * 300), (7, "g", "twice" * 300)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, type string")
    records = read_records(spark, write_archives(pages.repartition(3), new_folder(spark, "test")))
    found = captures(records).withColumn("to", page_of(F.col("refers_to"))).collect()
    expected = Counter()
    for page, _, html in rows:
        data = (html or "").encode()
        again = html == copy and page != 9
        expected[f"page: {'' if page is None else page}", "revisit" if again else "response", len(data), hashlib.sha1(data).hexdigest(),
                 "9" if again else None, b"" if again else data] += 1
    assert Counter((r.metadata.text.strip() if r.metadata.text.strip() != "page:" else "page: ", r.type, r.payload_bytes, r.payload_digest, r.to,
                    bytes(r.payload)) for r in found) == expected
    assert {r.request.headers.splitlines()[0] for r in found if r.payload_digest == hashlib.sha1(b"short").hexdigest()} == {"GET c HTTP/1.1", "GET d HTTP/1.1"}
    assert captures(read_records(spark, write_archives(pages.limit(0), new_folder(spark, "test")))).count() == 0


def test_records_are_joined_whichever_names_the_other(spark):
    rows = [("r1", "response", ["q1"], "p"), ("q1", "request", [], "q"), ("m1", "metadata", ["r1"], "m"), ("r2", "response", [], "p")]
    records = spark.createDataFrame([(*r[:3], r[3].encode(), "GET") for r in rows],
                                    "record_id string, type string, concurrent_to array<string>, payload binary, http_headers string")
    found = {r.record_id: (r.request and r.request.record_id, r.metadata and r.metadata.text) for r in captures(records).collect()}
    assert found == {"r1": ("q1", "m"), "r2": (None, None)}
