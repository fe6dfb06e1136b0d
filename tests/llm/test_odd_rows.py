"""Every corpus operator on small tables: nulls, empty and long texts, repeats, ties, clashing columns."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costtrace.llm import (byte_bpe, language_id, near_duplicates, packing, page_wrappers, personal_data, pivot_search,
                           pretokens, quality_classifier, quality_rules, repeated_passages)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
#: Names that the operators give their own columns.
CLASHING = "row string, kept boolean, spans string, key long, ids int, score double, start int"


def made_up_text(rng, words):
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: prose-like rows, copies, near copies, passages, and odd rows."""
    rng = random.Random(5)
    base = [made_up_text(rng, 120) for _ in range(12)]
    passage = made_up_text(rng, 60)
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(20 + i, t.replace(t.split()[50], "changed", 1)) for i, t in enumerate(base[:4])]
    rows += [(40 + i, made_up_text(rng, 30) + " " + passage + "\n" + made_up_text(rng, 9)) for i in range(5)]
    rows += [(60, None), (61, ""), (62, " \n\t "), (63, "a" * 900), (64, "漢字 かな"), (65, "one two"), (66, "one two"),
             (67, made_up_text(rng, 20_000)), (68, "x"), (69, "don't we'll 12 ½  \n\n <|endoftext|> \U0001f600"),
             (0, base[0]), (None, base[5])]
    return (spark.createDataFrame([(i, t, None, None) for i, t in rows], "doc_id long, text string, lang string, note string")
            .selectExpr("*", *[f"cast(null as {c.split()[1]}) as {c.split()[0]}" for c in CLASHING.split(", ")]))


def texts(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


def test_near_duplicates_match_all_pairs(docs):
    rows, sets = texts(docs), []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else None)
    like = [[i != j and bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in range(len(rows)) if like[i][j])]) for i in range(len(rows))]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = Counter((rows[i][0], least[group[i]], sum(like[i])) for i in range(len(rows)))
    got = near_duplicates.similarity_classes(docs)
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in got.collect()) == expected


def test_one_document_of_each_class_stays(docs):
    kept = near_duplicates.one_of_each_class(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and None not in ids
    assert not {20, 21, 22, 23, 66} & set(ids) and {0, 1, 40, 60, 61, 62, 65} <= set(ids)


def test_unrelated_texts_with_one_id_both_stay(spark):
    rng = random.Random(4)
    rows = [(1, made_up_text(rng, 80)), (1, made_up_text(rng, 80)), (2, made_up_text(rng, 80))]
    kept = near_duplicates.one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted(rows)


def test_split_buckets_and_cells_lose_no_link(spark):
    rng = random.Random(8)
    base = made_up_text(rng, 200).split()
    rows = [(i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(60)]
    small = near_duplicates.Likeness(bucket_rows=7, cell_rows=9)
    got = near_duplicates.similarity_classes(spark.createDataFrame(rows, "doc_id long, text string"), small).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 59)}


def test_repeated_passages_match_every_window(docs):
    rows, seen = texts(docs), Counter()
    for _, text in rows:
        data = text.encode()
        seen.update(data[i:i + 200] for i in range(len(data) - 199))
    expected = Counter()
    for doc, text in rows:
        data, gone = text.encode(), bytearray(len(text.encode()))
        for i in range(len(data) - 199):
            if seen[data[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        expected[doc, bytes(b for b, g in zip(data, gone) if not g)] += 1
    done = repeated_passages.without_repeats(docs).select("row.doc_id", "row.note", "kept").collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in done) == expected


def test_encoding_matches_the_library_and_round_trips(docs):
    vocabulary = pretokens.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=pretokens.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    done = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).select("row.doc_id", "row.text", "ids", "decoded").collect()
    assert len(done) == docs.count()
    for r in done:
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == plain.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_packing_is_gapless_and_keeps_every_token(docs):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    placed = packing.pack(docs, pretokens.read_tokenizer(path), capacity=256).collect()
    length = Counter()
    for r in placed:
        length[r.doc_id] += r.length
        assert r.length == 256 or r.piece == 0
    expected = Counter()
    for doc, text in texts(docs):
        expected[doc] += len(plain.encode(text, add_special_tokens=False).ids) + 1
    assert length == expected
    ends = Counter()
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert ends[r.sequence_id] == r.offset
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256 and len(ends) <= -(-sum(length.values()) // 256) + 1


def test_two_tighter_pieces_replace_the_smallest():
    plan = packing.best_two_fit({7: 1, 2: 1, 1: 2, 3: 0}, 11)
    assert sorted(plan[:, 3].tolist()) == [0, 0, 0]  # 7 + 2 + 1 + 1 in one sequence
    plan = packing.best_two_fit({6: 1, 3: 2, 4: 1}, 12)  # 6 + 4 leaves 2; 6 + 3 + 3 leaves none
    assert {(r[0], r[2]) for r in plan.tolist() if r[3] == 0} == {(6, 1), (3, 2)}


def test_quality_rules_by_hand(docs, spark):
    row = quality_rules.judge(spark.createDataFrame([(1, "a b c a b c\na b c a b c\n#é x")], "doc_id long, text string"), {}).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (14, 15, 1, 1, 12)
    assert row.base_failed and not row.kept
    judged = quality_rules.judge(docs, quality_rules.language_references(docs))
    assert judged.count() == docs.count() and judged.select("row.*").columns == docs.columns
    for r in judged.select("row.text", "n_words", "n_repeat_words").collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        held = {j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
        assert (r.n_words, r.n_repeat_words) == (len(w), len(held))


def test_languages_without_reference_are_judged_by_counts(spark):
    # Invented words in Latin and Cyrillic letters, and invented noise.
    rng = random.Random(6)
    latin, cyrillic = (["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(25)]
                       for letters in ("abcdefghijklmnop", "абвгдежзиклмнопрст"))
    rows = [(i, " ".join(rng.choices(latin, k=100)), "la") for i in range(40)]
    rows += [(50, " ".join(rng.choices(cyrillic, k=100)), "ru"), (51, " ".join(rng.choices(cyrillic, k=100)), None),
             (52, " ".join(made_up_text(rng, 1) + "xyz" for _ in range(100)), "rare"),
             (60, " ".join(rng.choices(latin, k=100)).upper(), None), (61, " ".join(rng.choices(cyrillic, k=100)), "la")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = quality_rules.judge(docs, quality_rules.language_references(docs))
    assert {r.doc_id for r in judged.where("not kept").select("row.doc_id").collect()} == {60, 61}


def test_personal_data_spans(docs, spark):
    # Addresses and numbers made up for this test.
    text = "Mail é jo.d@ex-1.org, +1 (202) 555-0143; host 10.0.0.7 not 300.1.1.1; 4111 1111 1111 1111 or 4111111111111112."
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), frozenset()).first()
    assert [(s.kind, text[s.start:s.end]) for s in row.spans] == [
        ("email", "jo.d@ex-1.org"), ("phone", "+1 (202) 555-0143"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111")]
    assert "<email>" in row.masked and "300.1.1.1" in row.masked
    found = personal_data.find_personal_data(docs)
    assert found.count() == docs.count()
    assert found.where("row.text is null and masked is not null").isEmpty()


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-300, 300, 6).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 320)] + [(400, []), (401, [5])]
    table = spark.createDataFrame(rows, "id long, v array<long>")
    got = pivot_search.top_k(table, table.where("id % 10 = 0"), block_rows=64, sample_rows=32).collect()
    wide = {i: np.array(v + [0] * (6 - len(v))) for i, v in rows}
    expected = set()
    for q in (i for i in wide if i % 10 == 0):
        best = sorted((-int(wide[q] @ v), i) for i, v in wide.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_search_leaves_out_broken_vectors(spark):
    table = spark.createDataFrame([(1, [0.5]), (2, None), (3, [None]), (4, [float("nan")]), (5, [float("inf")]), (6, [-0.001]), (1, [0.5])],
                                  "vec_id long, embedding array<double>")
    assert {(r.id, tuple(r.v)) for r in pivot_search.scaled_vectors(table, "vec_id", "embedding").collect()} == {(1, (128,)), (6, (-1,))}
    huge = spark.createDataFrame([(1, [2**40]), (2, [2**40]), (3, [-1])], "id long, v array<long>")
    assert {(r.query_id, r.id, r.score) for r in pivot_search.top_k(huge, huge.where("id = 1")).collect()} == {(1, 2, 2**63 - 1), (1, 3, -2**40)}


def test_pages(spark):
    # Invented pages of one host.
    page = ('<html><head><title>t</title><script>"</article>"</script></head><body><div class="menu">Home</div><div class="text"><h1>Title {0}</h1>'
            '{1}<div id="comments"><p>first!</p></div></div><footer>&copy; us</footer></body></html>')
    rows = [(i, "http://a.example/x", page.format(i, "".join(f"<p>Words &amp; more {i} {j}\n <b>b</b>old" for j in range(i)))) for i in range(6)]
    rows += [(10, None, None), (11, "nonsense", ""), (12, "http://b.example", "<p>lone text"), (13, "http://a.example/y", "plain < text")]
    got = {r.page_id: r.text for r in page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"))
           .select("row.page_id", "text").collect()}
    assert got[0] == "Title 0" and got[2] == "Title 2\nWords & more 2 0 bold\nWords & more 2 1 bold"
    assert (got[10], got[11], got[12], got[13]) == ("", "", "lone text", "plain < text")


def articles(spark, rows):
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    got = page_wrappers.extract_articles(pages).select("row.page_id", "text").collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_template_text_inside_articles_is_left_out(spark):
    # Invented pages.  The copies of one page don't make its text the template's.
    page = "<title>{0}</title><article id=post-{0}><p>Story <i>number</i> {0}.<div class=x7>Tell all your friends about this</div></article>"
    assert articles(spark, [("http://a.example/", page.format(i)) for i in [*range(6), *[6] * 9]]) == [
        f"Story number {i}." for i in [*range(6), *[6] * 9]]


def test_headings_that_articles_share_stay(spark):
    # Invented recipes.
    page = "<title>{0}</title><article><h1>Dish {0}</h1><h2>Ingredients</h2><ul><li>{0} eggs</ul><h2>Method</h2><p>Boil {0} minutes<h2>Tell your friends</h2></article>"
    assert articles(spark, [("http://a.example/", page.format(i)) for i in range(6)]) == [
        f"Dish {i}\nIngredients\n{i} eggs\nMethod\nBoil {i} minutes" for i in range(6)]


def test_every_part_of_an_article_is_kept(spark):
    # Invented pages without an article element.
    parts = "<body><div class=post><h1>Title</h1><div class=intro>Intro.</div><div class=body>{}</div></div><div class=more><a>Read on</a></div>"
    sections = "<body><section id=a>First part</section><section id=b>The second part</section>"
    two = "<body><article class=a>One</article><article class=b>Two, longer</article><div>Elsewhere</div>"
    assert articles(spark, [("http://a.example", parts.format("Long text. " * 30)), ("http://b.example", sections), ("http://c.example", two)]) == [
        "Title\nIntro.\n" + ("Long text. " * 30).strip(), "First part\nThe second part", "One\nTwo, longer"]


def test_rare_layouts_and_pages_without_host(spark):
    # Invented pages: one of 60 has another layout, and those without host share a line by chance.
    usual, rare = "<div class=a>Text {}</div><div class=b>Times {}</div>", "<div class=a>Tags</div><div class=text>A rare story, and long</div>"
    rows = [("http://a.example", usual.format(f"{i} " * 20, i)) for i in range(60)] + [("http://a.example", rare)]
    assert articles(spark, rows)[-1] == "Tags\nA rare story, and long"
    alone = [(url, f"<p>Same line<p>Other {i}") for i, url in enumerate([None, "nonsense", "", None, "x", "y"])]
    assert articles(spark, alone) == [f"Same line\nOther {i}" for i in range(6)]


def test_names_of_enclosing_elements_hide_no_article(spark):
    # Invented pages.
    pages = ["<body class='single no-sidebar'><p>Text</body>", "<body class=sidebar><p>Text</body>", "<div class='content with-sidebar'><p>Text</div>",
             "<form class=sidebar><div><p>Text</div></form><div class=menu>Go</div>"]
    assert articles(spark, [(f"http://{i}.example", p) for i, p in enumerate(pages)]) == ["Text"] * 4


@pytest.fixture(scope="module")
def corpus(sf01):
    return sf01


def test_languages_of_held_out_documents(spark, corpus, docs):
    truth = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "lang")
    seen = language_id.document_languages(spark, corpus).where("held_out").join(truth, "doc_id")
    assert seen.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language_id.learn_languages(spark.createDataFrame([("the cat " * 300, "en"), ("кот и дом " * 300, "ru")], "text string, lang string"))
    mixed = spark.createDataFrame([("the cat the cat кот и дом и кот и дом",), (None,), ("12 !",)], "text string")
    rows = language_id.label_languages(mixed, model).collect()
    assert [(s.lang, s.words) for s in rows[0].spans] == [("en", 4), ("ru", 7)]
    assert [r.language for r in rows] == ["ru", "und", "und"] and rows[1].score == 0
    untaught = language_id.label_languages(docs, language_id.learn_languages(docs))
    assert {r.language for r in untaught.select("language").collect()} == {"und"}


def test_small_languages_and_emoji(spark):
    # Little invented text in Russian and Korean next to much in English.
    taught = [("the cat sat on the mat " * 3000, "en"), ("кот и дом", "ru"), ("고양이가 집에 있다", "ko")]
    model = language_id.learn_languages(spark.createDataFrame(taught, "text string, lang string"))
    asked = spark.createDataFrame([("the cat " + "\U0001f600" * 8,), ("дом и кот",), ("집에 고양이가",), ("\U0001f600 ☃",)], "text string").coalesce(1)
    assert [r.language for r in language_id.label_languages(asked, model).collect()] == ["en", "ru", "ko", "und"]


def test_more_than_128_languages():
    scores = np.zeros((6, 300), np.float32)
    scores[[0, 1, 2], 299] = scores[[3, 4, 5], 140] = 50
    assert language_id.viterbi(scores, np.array([0, 6]), 12.0).tolist() == [299] * 3 + [140] * 3


def test_quality_of_held_out_documents(spark, corpus, docs):
    truth = spark.read.parquet(f"{corpus}/labels.parquet").select("doc_id", "quality")
    seen = quality_classifier.document_quality(spark, corpus).where("held_out").join(truth, "doc_id")
    assert seen.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93
    scores = quality_classifier.score_quality(docs, None).select("score").collect()
    assert len(scores) == docs.count() and {r.score for r in scores} == {0.5}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    ranks = pretokens.read_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    for result in (quality_rules.judge(none, quality_rules.language_references(none)), near_duplicates.similarity_classes(none),
                   near_duplicates.one_of_each_class(none), repeated_passages.without_repeats(none),
                   personal_data.find_personal_data(none), packing.pack(none, ranks), byte_bpe.encode(none, ranks),
                   language_id.label_languages(none, language_id.learn_languages(none)),
                   quality_classifier.score_quality(none, quality_classifier.learn_neighbours(none, none.selectExpr("doc_id", "1 as label"))),
                   page_wrappers.extract_articles(spark.createDataFrame([], "url string, html string")),
                   pivot_search.top_k(*[spark.createDataFrame([], "id long, v array<long>")] * 2)):
        assert result.count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, corpus):
    import corpus_pipeline
    kept = docs.withColumn("n_chars", F.length("text"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, kept, corpus)
        assert out.dtypes == kept.dtypes
        assert out.where("n_chars <> length(text)").isEmpty()
    placed = corpus_pipeline.STAGES[-1][1](spark, kept, corpus)
    assert placed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()
