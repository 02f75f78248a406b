"""Text operators against plain versions of the same rules, on small made-up rows with odd ones among them."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cadence.llm import mixture, pages, personal_data, quality, text_model, tokens, toxicity
from cadence.llm.common import small_batches
from cadence.llm.near_duplicates import near_duplicates, without_near_duplicates
from cadence.llm.neighbours import nearest_neighbours

SYLLABLES = "ba de ki lo mu na po ri su ta ve zo".split()
ODD_TEXTS = [None, "", " \n\t ", "x", "Ünï çödé 漢字 🙂", "a" * 5000, " non breaking　 \r\n\r\n"]


def made_up_words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def documents(spark, texts, schema="doc_id long, text string"):
    small_batches(spark)
    return spark.createDataFrame(list(enumerate(texts)), schema)


def test_toxicity_finds_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words, toxic = made_up_words(rng, rng.randint(5, 80)), i % 5 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(("wretch", "BLOCKHEAD", "scoundrel")))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9000 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 3] + [(1, None), (1, 0)], "doc_id long, toxic int")
    model = toxicity.fit(toxicity.training_sample(docs, labels))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()}
    held_out = [(scores[i] >= toxicity.THRESHOLD) == bool(t) for i, _, t in rows if i % 3 == 0]
    assert sum(held_out) / len(held_out) > 0.97
    assert all(0 <= scores[9000 + i] < toxicity.THRESHOLD for i in range(len(ODD_TEXTS)))
    nobody = toxicity.fit(toxicity.training_sample(docs, labels.where("false")))
    assert docs.select(F.max(toxicity.toxicity_score(nobody, F.col("text")))).first()[0] < 0.01


def test_tokens_agree_with_encoding_whole_texts(spark):
    from tokenizers import Tokenizer

    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(2)
    shared = " ".join(made_up_words(rng, 400))
    texts = ODD_TEXTS + ["it's we'll  don't   stop\n\n\n now <|endoftext|>x <|endoftext|>", shared, "Other start. " + shared + "\n", shared[3:] + "é" * 900, " " * 3000 + "end"]
    ids = tokens.encode(F.col("text"), folder)
    rows = tokens.gather_similar(documents(spark, texts)).select("doc_id", ids.alias("ids")).withColumn("back", tokens.decode(F.col("ids"), folder)).collect()
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == whole.encode(text, add_special_tokens=False).ids
        assert row.back == text


def test_encoded_corpus_decodes_to_its_texts(spark):
    docs = documents(spark, ODD_TEXTS).withColumns({"lang": F.lit("en"), "source": F.lit("web")})
    rows = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i: i + 5])].append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_follow_their_definitions(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, "a b c d e a b c d e", "a a a a a a a", "one\none\n two\n\n\none#*|"]
    texts += ["\n".join(" ".join(rng.choices("abc", k=4)) for _ in range(12)) for _ in range(20)]
    rows = documents(spark, texts).select("doc_id", quality.statistics(F.col("text")).alias("s")).collect()
    assert {r.doc_id: tuple(r.s) for r in rows} == {i: plain_statistics(t or "") for i, t in enumerate(texts)}


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    rng = random.Random(4)
    texts = [" ".join(made_up_words(rng, int(rng.lognormvariate(5, 0.6)) + 20)) for _ in range(500)]
    junk = [" ".join(w + "%%%" for w in made_up_words(rng, 100)) for _ in range(60)]
    rows = documents(spark, texts + junk + ODD_TEXTS).select("doc_id", F.lit("en").alias("lang"), F.lit(None).cast("string").alias("source"), quality.statistics(F.col("text")).alias("s")).select("*", "s.*").drop("s")
    kept = {r.doc_id: r.kept for r in quality.with_verdict(rows).collect()}
    assert sum(kept[i] for i in range(500)) >= 498
    assert not any(kept[i] for i in range(500, len(kept)))
    assert quality.with_verdict(rows.where("false")).count() == 0


def test_main_text_of_pages(spark):
    small_batches(spark)
    body = "<nav><ul><li><a href='/x'>Home {0}</a></ul></nav><div class='ad'>Buy {0}!</div><article><h1>Title {0}</h1><p><b>One &amp; {0}<br>two<p>Three</article><footer>&copy; {0}</footer>"
    plain = "<div id=top><div>Same on all pages</div></div><div id=text><p>Story {0} of the day</p><p>More of {0}</p></div>"
    rows = [(i, f"http://a.example/{i}", f"<html><head><title>t</title><script>var t='</p>';</script></head><body>{body.format(i)}</body></html>") for i in range(6)]
    rows += [(10 + i, f"https://b.example:80/{i}", plain.format(i)) for i in range(6)] + [(20, None, None), (21, "nonsense", "<"), (22, "", "<p>Bare &lt;text")]
    got = {r.page_id: r.text for r in pages.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(6)] == [f"Title {i}\nOne & {i} two\nThree" for i in range(6)]
    assert [got[10 + i] for i in range(6)] == [f"Story {i} of the day\nMore of {i}" for i in range(6)]
    assert (got[20], got[22]) == ("", "Bare <text")


def test_main_text_in_layouts_with_telling_names(spark):
    small_batches(spark)
    layouts = [
        "<body class='home has-sidebar'><article><p>Story</p></article></body>",
        "<div class='content-with-sidebar'><article><p>Story</p></article><div class='site-footer'>Frame</div></div>",
        "<div class='sidebar'><article><p>Story</p></article></div><p>Top</p>",
        "<form id='search'><main><p>Story</p></main></form>",
        "<article><div class='post-header'><h1>Story</h1></div><div class='post-comments'>Frame</div></article>",
        "<div class='post'><div class='entry-header'><h1>Story</h1></div></div><div class='main-nav'>Frame</div>",
        "<article><p>Story</p></article><div id='comments'><article>Frame, longer than the story</article></div>",
    ]
    rows = [(i, f"http://{i}.example/", html) for i, html in enumerate(layouts)]
    rows.append((len(rows), "http://x.example/", "<article><h2 id='related-work'>Related work</h2><p>One</p><h2 id='search'>Search</h2><p>Two</p></article>"))
    got = [r.text for r in pages.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]
    assert got == ["Story"] * len(layouts) + ["Related work\nOne\nSearch\nTwo"]


def test_copies_of_a_page_keep_their_text(spark):
    small_batches(spark)
    page = "<div><p>Story of the day</p><p>More of it</p></div>"
    rows = [(i, f"http://{'a' if i < 2 else 'b'}.example/{i}", page) for i in range(40)]
    got = pages.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["Story of the day\nMore of it"] * 40


def plain_targets(sizes, weights=(1, 2, 3)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in target]
        rest, share = total - sum(target.values()), sum(weight[s] for s in free)
        above = [s for s in free if rest * weight[s] / share > 3 * sizes[s]]
        if not above:
            return target | {s: rest * weight[s] / share for s in free}
        target |= {s: 3.0 * sizes[s] for s in above}


def test_mixture_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "c", "d", None, ""]), rng.randint(0, 300)) for i in range(3000)] + [(7, "tiny", 5), (7, "tiny", 5)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("mixed", F.lit(1))
    got = mixture.with_copies(df).collect()
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    expected, taken = plain_targets(sizes), Counter()
    for r in got:
        assert 0 <= r.mix.copies <= 3 and r.mix.source_size == sizes[r.source]
        assert math.isclose(r.mix.target, expected[r.source])
        taken[r.source] += r.mix.copies * r["size"]
    assert all(abs(taken[s] - expected[s]) <= 0.01 * expected[s] + 10 for s in sizes)
    again = mixture.with_copies(df.repartition(5)).collect()
    assert sorted((r.doc_id, r.mix.copies) for r in got) == sorted((r.doc_id, r.mix.copies) for r in again)
    texts = spark.createDataFrame([(1, "a b", None, 0), (2, None, None, 0)], "doc_id long, text string, source string, mix int")
    assert mixture.mix(texts).columns == texts.columns and mixture.mix(texts.where("false")).count() == 0


def plain_log10(history, training):
    """Prediction by partial matching of the last byte of `history`, straight from its definition."""
    excluded, score = set(), 0.0
    for order in range(text_model.CONTEXT, text_model.SHORTEST - 1, -1):
        context = history[-order - 1: -1]
        seen = Counter(w[-1] for w in training if w[-order - 1: -1] == context)
        offered = {s: n for s, n in seen.items() if s not in excluded}
        if offered:
            total = sum(offered.values()) + len(offered)
            if history[-1] in offered:
                return score + math.log10(offered[history[-1]] / total)
            score += math.log10(len(offered) / total)
        excluded |= set(seen)
    return score - math.log10(256 - len(excluded))


def test_language_model_follows_its_definition(spark):
    rng = random.Random(6)
    texts = ODD_TEXTS[:5] + [" ".join(made_up_words(rng, 30)).title() for _ in range(12)]
    got = {r.doc_id: r for r in text_model.text_scores(documents(spark, texts), F.col("doc_id") % 3 > 0, block_bytes=700).collect()}
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split() for t in texts]
    data = [b"\n" * 5 + b" ".join(w) + b"\n" for w in words]
    windows = [[d[i - 5: i + 1] for i in range(5, len(d))] for d in data]
    training = [w for i, own in enumerate(windows) if i % 3 for w in own]
    counts = Counter(w for i, own in enumerate(words) if i % 3 for w in [*own, b"\n"])
    for i, row in got.items():
        assert math.isclose(row.score, sum(plain_log10(w, training) for w in windows[i]), rel_tol=1e-5)
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in [*words[i], b"\n"])
        assert math.isclose(row.base_score, base) and row.n_tokens == len(words[i]) + 1
    assert text_model.text_scores(documents(spark, texts).where("false"), F.lit(True)).count() == 0


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rng = random.Random(7)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = made_up_words(rng, 120)
        for edits in (0, 0, 1, 2, 3, 4, 6, 9, 15):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(len(own))] = "".join(made_up_words(rng, 3))
            texts.append(" ".join(own).upper() if edits == 2 else " ".join(own))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i: i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))})
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    df = documents(spark, texts).withColumn("size", F.lit("clash"))
    got = {r.doc_id: r for r in near_duplicates(df, 3, 85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == component
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    odd = df.union(df.limit(3)).union(df.limit(1).withColumn("doc_id", F.lit(None)))
    assert without_near_duplicates(odd, 3, 85).where("doc_id is not null").count() == len(set(component))
    assert near_duplicates(df.where("false")).count() == 0


def test_neighbours_have_the_recall_they_promise(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[40:90] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2010, [0.0] * 16), (2020, [None] + [1.0] * 15), (2030, [float("nan")] * 16), (2040, [1.0]), (None, [1.0] * 16), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest_neighbours(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    assert sorted(found) == list(range(0, 1500, 10))
    hits = 0
    for query, own in found.items():
        distances = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        assert own == sorted(own) and all(math.isclose(distances[i], d, abs_tol=1e-12) for d, i in own)
        best = [i for i in np.lexsort((np.arange(1500), distances)).tolist() if i != query][:10]
        hits += len({i for _, i in own} & set(best))
    assert hits / (10 * len(found)) >= 0.9
    assert nearest_neighbours(df.where("false"), F.lit(True)).count() == 0


def test_copies_of_one_vector_do_not_hide_other_neighbours(spark):
    rng = np.random.default_rng(10)
    vectors = (np.repeat(rng.normal(size=(150, 16)), 20, axis=0) + rng.normal(size=(3000, 16)) * 0.3).astype(np.float32)
    vectors[::3] = np.float32(0.01)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest_neighbours(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for query in range(0, 3000, 10):
        distances = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), distances)).tolist() if i != query][:10]
        assert len(found[query]) == 10 and (query % 3 or found[query] == best)
        hits += len(set(found[query]) & set(best))
    assert hits / 3000 >= 0.95


def test_personal_data_spans_and_masks(spark):
    texts = ODD_TEXTS + [
        "write to ann.b+c@mail.example.org, or a@b.cc@d.ee!", "x@y @z.com a@b", "host 10.0.0.256 and 192.168.1.77.5 or 1.2.3",
        "card 4539 1488 0343 6467 or 4539148803436468 or 1234", "call +44 (20) 7946-0958 now, +1 23, 🙂 +49.30.1234567.",
        "use 8.8.8.8 for DNS", "1.1.1.1", "a@b.c", "+12345678", "4539148803436467",
    ]
    strict = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def passes(kind, match):
        digits = [int(d) for d in match if d.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in match.split(".")), "card": 16 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]

    df = documents(spark, texts).withColumn("spans", F.lit(1))
    masked = {r.doc_id: r.text for r in personal_data.redact(df, personal_data.SpanModel()).collect()}
    for r in personal_data.find_personal_data(df.drop("spans"), personal_data.SpanModel()).collect():
        text = texts[r.doc_id] or ""
        expected = [(k, m.start(), m.end()) for k, p in strict.items() for m in re.finditer(p, text) if passes(k, m[0])]
        assert [tuple(s) for s in r.base] == expected == [tuple(s) for s in r.spans]
        for kind, start, end in sorted(expected, key=lambda s: -s[1]):
            text = f"{text[:start]}<{kind}>{text[end:]}"
        assert (masked[r.doc_id] or "") == text


def test_personal_data_written_in_other_ways_are_found(spark):
    # All addresses and numbers are made up for the test.
    rng = random.Random(9)

    def luhn(digits):
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def number(good):
        while True:
            digits = [4] + [rng.randrange(10) for _ in range(15)]
            if luhn(digits) == good:
                return "".join(map(str, digits))

    def sentence(inner):
        return " ".join([*made_up_words(rng, 6), inner, *made_up_words(rng, 6)])

    texts = []
    for _ in range(150):
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        texts += map(sentence, (phone, f"{made_up_words(rng, 1)[0]}@mail.example.org", f"10.{rng.randint(0, 255)}.3.77", number(True), number(False), f"{rng.randint(10, 99)} 500 000"))
    model = personal_data.fit(documents(spark, texts))
    hidden = ["(212) 555-0147", "212-555-0147", "212.555.0147", "ann [at] mail [dot] org", "ann(at)mail.org", "10 . 1 . 2 . 3", "4539.1488.0343.6467"]
    kept = [number(False), "12 500 000", "1998 1999 2000", "4539.1488.0343.6468", "10 . 1 . 2 . 300", "3 @ 5.99"]
    masked = [r.text for r in personal_data.redact(documents(spark, [f"so {t} it is" for t in hidden + kept] + ["at ann [at] mail [dot] org. Then"]), model).orderBy("doc_id").collect()]
    assert masked[: len(hidden)] == [f"so <{k}> it is" for k in ["phone"] * 3 + ["email"] * 2 + ["ip", "card"]]
    assert masked[len(hidden): -1] == [f"so {t} it is" for t in kept]
    assert masked[-1] == "at <email>. Then"
