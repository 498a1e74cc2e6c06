"""Text operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from tickframe.llm import contamination, language, lines, near_dups, packing, pages, quality_model, quality_rules, sharding, toxicity
from tickframe.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, rest string, n_lines int"
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "word"), (904, "word"), (905, "long " * 30_000), (None, "no id here")]


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "src", "mine", 7) for i, t in texts], DOCS)


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_repeated_lines_stay_in_one_document(spark):
    shared = "This line is repeated in many of the documents here"
    texts = [(i, f"own line {i}\n  {shared.upper() if i % 2 else shared}\t\nshort\n{shared}") for i in range(6)] + ODD
    out = {r.doc_id: r for r in lines.drop_repeated_lines(table(spark, texts)).collect()}
    assert len(out) == len(texts)
    assert [out[i].n_dropped for i in range(6)] == [2, 2, 2, 2, 2, 0]
    assert out[0].text == "own line 0\nshort" and out[5].text == texts[5][1]
    assert (out[900].text, out[900].n_lines, out[901].n_lines, out[902].n_lines) == (None, 1, 1, 2)
    assert (out[0].rest.rest, out[0].rest.n_lines) == ("mine", 7)


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    assert sorted(lines.PerfectHash.build(keys).number(keys)) == [*range(5000)]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    rng = random.Random(size)
    texts = []
    for base in range(12):
        original = words(rng, rng.choice([5, 60, 700]))
        for copy in range(rng.randrange(1, 9)):
            edited = [w if rng.random() > 0.02 * copy else "edit" + w for w in original]
            texts.append((len(texts), " ".join(edited)))
    texts += ODD
    sets = {i: set(zip(*[w[k:] for k in range(min(size, len(w)))])) for i, t in texts if i is not None and (w := (t or "").split())}
    first = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    first[a] = first[b] = min(first[a], first[b])
    out = {r.doc_id: r for r in near_dups.near_duplicates(table(spark, texts), size).collect()}
    assert len(out) == len(texts)
    assert {i: out[i].component_id for i in sets} == first
    assert out[900].component_id == 900 and out[902].component_id == 902 and out[900].n_shingles == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(3)
    texts = [(i, " ".join(words(rng, rng.randrange(20, 60)))) for i in range(1500)]
    texts += [(2000 + i, texts[i][1]) for i in range(20)] + [(i, t) for i, t in ODD if i != 905]
    out = sharding.shard_by_bytes(table(spark, texts), 5).collect()
    held = defaultdict(list)
    for r in out:
        held[r.shard].append(r)
    sizes = [sum(r["size"] for r in own) for own in held.values()]
    assert len(out) == len(texts) and len(held) == 5 and max(sizes) - min(sizes) < 0.02 * max(sizes)
    assert all(sorted(r.slot for r in own) == [*range(len(own))] for own in held.values())
    shard = {r.doc_id: r.shard for r in out}
    assert all(shard[i] == shard[2000 + i] for i in range(20))


def test_packed_pieces_rebuild_each_document(spark):
    rng = random.Random(4)
    texts = [(i, " ".join(words(rng, rng.randrange(1, 50)))) for i in range(300)] + ODD
    out = packing.pack_table(table(spark, texts), tokenizer_file(), 64).collect()
    plain, sequences = Tokenizer.from_file(tokenizer_file()), defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in out) / 64 + 1
    for i, text in texts:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], np.uint32)
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in out if r.doc_id == i)
        assert own == [(k, at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes())) for k, at in enumerate(range(0, len(ids), 64))]


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" .,!?'sSİßΣ\ń ")), max_size=40))
def test_word_ids_equal_whole_text_ids(text):
    whole = Tokenizer.from_file(tokenizer_file()) if not hasattr(test_word_ids_equal_whole_text_ids, "t") else test_word_ids_equal_whole_text_ids.t
    test_word_ids_equal_whole_text_ids.t = whole
    assert packing._encoder(tokenizer_file())(text.encode()) == np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()


def test_rule_measurements_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [(i, "\n".join(" ".join(words(rng, rng.randrange(0, 9), 3)) for _ in range(rng.randrange(1, 9)))) for i in range(150)] + ODD
    out = {r.doc_id: r for r in quality_rules.measure(table(spark, texts)).collect()}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        often = Counter(windows)
        covered = {p for k, x in enumerate(windows) if often[x] > 1 for p in range(k, k + 5)}
        full = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        got = out[i]
        assert (got.n_words, got.word_chars, got.n_repeat_words, got.n_dup_lines) == (len(w), sum(map(len, w)), len(covered), len(full) - len(set(full)))


def test_windows_with_nearly_the_same_hash_are_no_repeats(spark):
    fill = [f"x{i}" for i in range(40_000)]
    alike = "a b c w4257 w1798".split(), "a b c w6398 w2133".split()  # the first 48 bits of their hashes are equal
    texts = [(1, " ".join([*alike[0], *fill, *alike[1]])), (2, " ".join([*alike[0], *fill, *alike[1], *alike[0]]))]
    assert {r.doc_id: r.n_repeat_words for r in quality_rules.measure(table(spark, texts)).collect()} == {1: 0, 2: 10}


def test_ablation_counts_what_one_rule_alone_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed long")
    found = {r.rule: (r.failed, r.only_this) for r in quality_rules.ablation(ledger, "1").collect()}
    assert found == {"too_few_words": (3, 2), "repeated_phrases": (1, 0)}


def test_benchmark_items_are_found_whole_and_edited(spark):
    rng = random.Random(6)
    items = [" ".join(words(rng, 30, 3000)) for _ in range(5)]
    noise = lambda n: " ".join(words(rng, n, 3000))
    edited = " ".join("changed" if k % 8 == 7 else w for k, w in enumerate(items[1].split()))
    texts = [(0, f"{noise(80)} {items[0].upper()}, {noise(80)}"), (1, f"{noise(9)} {edited}"), (2, noise(400)), *ODD]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contamination.find_contamination(table(spark, texts), benchmark).collect()}
    assert found.keys() == {(0, 0), (1, 1)} and found[0, 0] == 1.0 and 0.5 < found[1, 1] < 1


def test_benchmark_items_are_found_in_any_number_of_copies(spark):
    rng = random.Random(9)
    items = [" ".join(words(rng, n, 3000)) for n in (16, 5)]
    edited = " ".join("changed" if k in (1, 3, 9, 12) else w for k, w in enumerate(items[0].split()))  # one run of five words is left
    texts = [(i, f"{' '.join(words(rng, 40, 3000))} {(edited, items[1])[i % 2]} end") for i in range(300)]
    found = contamination.find_contamination(table(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i % 2) for i in range(300)]


def test_clean_documents_without_an_id_stay(spark, tmp_path):
    rng = random.Random(11)
    item = " ".join(words(rng, 30, 3000))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, [(None, f"held {item}"), (None, "clean"), (None, None), (1, f"also {item}"), (2, "clean too")])
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and {(r.doc_id, r.text) for r in left.collect()} == {(None, "clean"), (None, None), (2, "clean too")}


def test_all_that_alignment_accepts_is_found():
    rng = random.Random(10)
    items = [contamination.hash_words(" ".join(words(rng, n, 60)).encode()) for n in [5, 8, 15, 16, 16, 20, 25, 40, 130] * 3]
    index, accepted = contamination.ItemIndex(items, 5, 0.5, 50), 0
    fifths = 0
    for i, item in enumerate(items):
        for every in (2, 3, 4, 5, 6):
            for edit in ("replace", "insert", "drop"):
                new = contamination.hash_words(" ".join(words(rng, len(item), 10**6)).encode())
                text = [x for k, (w, e) in enumerate(zip(item, new)) for x in ([w] if k % every < every - 1 else {"replace": [e], "insert": [w, e], "drop": []}[edit])]
                text = np.array([*new[:9], *text, *new[9:]], np.uint64)
                if contamination.align(item, text) >= index.least[i]:
                    accepted += 1
                    fifths += every == 5 and edit == "replace"
                    assert i in {hit[0] for hit in index.find(text)}
    assert accepted > 250 and fifths >= 21


def test_main_text_leaves_out_furniture(spark):
    article = "<article><h1>Title &amp; more</h1><p>First\n <b>part<br>here</b><p>Second</p><div class='comments'>No</div></article>"
    page = f"<html><head><title>x</title></head><body><nav>Menu</nav><div class='ad'>Buy</div>{article}<script>var a='</p>'</script><footer>End"
    plain = [(10 + i, f"http://b.org/{i}", f"<body><div class=top>Always the same</div><div class=text><p>Own text {i}</p></div>") for i in range(8)]
    rows = [(1, "http://a.org/1", page), (2, None, None), (3, "http://a.org/2", ""), *plain]
    out = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[1] == "Title & more\nFirst part here\nSecond" and out[2] == out[3] == ""
    assert [out[10 + i] for i in range(8)] == [f"Own text {i}" for i in range(8)]


def test_copies_of_a_page_keep_their_text(spark):
    page = lambda text: f"<html><body><div class=top>Always the same</div><div class=text><p>{text}</p></div></body></html>"
    same = [(i, "http://a.org/x", page("One text")) for i in range(5)]
    mostly = [(100 + i, None, page("Copied" if i < 180 else f"Own text {i}")) for i in range(200)]
    out = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(same + mostly, "page_id long, url string, html string")).collect()}
    assert [out[i] for i in range(5)] == ["Always the same\nOne text"] * 5
    assert [out[100 + i] for i in range(200)] == ["Copied" if i < 180 else f"Own text {i}" for i in range(200)]


def test_a_branch_with_all_the_text_left_stays():
    blocks = [(("body", "div.top"), "Menu", 4), (("body", "div.text", "p"), "The text", 8)]
    assert pages.drop_branches(blocks, {"body", "body/div.top", "body/div.text"}) == blocks[1:]


@pytest.mark.parametrize("html, text", [
    ("<div class='content-sidebar-wrap'><main><p>Long text</p></main><div class=sidebar>More</div></div>", "Long text"),
    ("<div class='layout no-sidebar'><p>The long text of a page</p></div><div class=ad>Buy</div>", "The long text of a page"),
    ("<article class='post has-comments'><header class='entry-header'><h2>Title</h2></header><p>Text</p></article>", "Title\nText"),
    ("<form id=f><div><h1>Title</h1><p>Text</p></div><div class=menu><a href=/>All</a></div></form>", "Title\nText"),
    ("<div class=text><p>The main text in plain elements</p></div><article>Teaser</article>", "The main text in plain elements\nTeaser"),
    ("<div class=text><p>Text</p></div><div id=comments><p>A comment longer than the text</p></div>", "Text"),
    ("<div class=ad>An advert longer than the text</div><article><h1>Title</h1></article>", "Title"),
])
def test_marks_do_not_drop_the_main_text(html, text):
    assert "\n".join(b[1] for b in pages.central_blocks(pages.read_blocks(f"<html><body>{html}</body></html>"))) == text


def test_language_trees_tell_unseen_texts_apart(spark):
    rng = random.Random(7)
    make = {"aa": "ka lo mi ter sun".split(), "bb": "üß och ein zwo rau".split()}
    texts = [(i, " ".join("".join(rng.choices(make[lang], k=2)) for _ in range(20)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame([*texts, (900, None, "aa"), (901, "123", None)], "doc_id long, text string, lang string")
    trees = language.train_trees(docs.where("doc_id < 40"))
    n = trees.symbols
    np.testing.assert_allclose(np.exp2(-trees.bits.astype(float)).reshape(-1, n, 2).sum(axis=1), 1, rtol=1e-4)
    out = {r.doc_id: r.lang_pred for r in language.identify(docs, trees).collect()}
    assert all(out[i] == lang for i, _, lang in texts) and out[900] == out[901] == "und"


def test_lexicon_finds_disguised_words_but_not_exceptions():
    lexicon = (("idiot", 3.0), ("clown", 2.0))
    density = lambda text: toxicity.toxic_density(text, lexicon, ("clown fish",))
    assert density("you 1D10T there") == density("you idiоt there") == 1.0  # the second with a Cyrillic o
    assert density("a clown fish swims") == density("") == density(None) == density("nonidiot") == 0
    chosen = toxicity.choose_terms([("bad", 30, 0), ("badly", 30, 0), ("the", 40, 400)], 40, 400, 10)
    assert [*chosen] == ["badly"]


def test_byte_network_learns_symbols():
    rng = random.Random(8)
    texts = [" ".join(w + ("$$" if i % 2 else "") for w in words(rng, 40)).encode() for i in range(120)]
    labels = [1 - i % 2 for i in range(120)]
    net = quality_model.train_network(texts[:80], labels[:80], updates=150)
    assert np.mean([(net.probability(t) > 0.5) == y for t, y in zip(texts[80:], labels[80:])]) > 0.95
    assert 0 <= net.probability(b"") <= 1


def test_empty_tables_give_empty_results(spark):
    none, items = table(spark, []), spark.createDataFrame([], "item_id long, text string")
    results = [
        lines.drop_repeated_lines(none), near_dups.near_duplicates(none), sharding.shard_by_bytes(none, 4), packing.pack_table(none, tokenizer_file()),
        quality_rules.measure(none), contamination.find_contamination(none, items), language.identify(none, language.train_trees(none)),
        toxicity.score_texts(none, {}, 1.0), quality_model.score_texts(none, None), pages.main_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * 10
