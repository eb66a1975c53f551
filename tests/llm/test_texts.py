"""The per-text rules: quality, page text, token counts and piece ids. All texts are made up for the tests."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Tokenizer

from hirelens.llm import html_text, pieces, quality, token_counts

ODD = st.text(st.sampled_from(list("aabeI't  \n\t\x1c\x85\xa0é1½-.中　😀▁\r_\x00")), max_size=40)


def vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@given(st.lists(st.sampled_from("a b c dd é".split()), max_size=60), st.sampled_from([" ", "  ", "\n", " \n "]))
def test_repeated_words_equal_a_plain_count(words, gap):
    text = gap.join(words)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    got = dict(zip([c for c, _ in quality.COLUMNS], quality.judge(text), strict=True))
    assert got["n_words"] == len(words) and got["n_repeat_words"] == len(inside)
    assert got["word_chars"] == sum(map(len, words))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    assert got["n_dup_lines"] == len(lines) - len(set(lines))


GOOD = "The mill was built on the river. It has ground flour for the village ever since then."
MORE = "Carts brought the grain up a narrow lane, and the miller kept a tenth of every sack as pay."


@pytest.mark.parametrize("line", [
    "Home | News | Sport | Weather | About us.", "All rights reserved.", "BUY NOW AND SAVE A LOT OF MONEY!",
    "menu login register search", "a### b$$$ c%%% d&&& e*** f. g***",
])
def test_lines_that_are_no_text_are_cut_and_prose_stays(line):
    *_, kept, lost, clean = quality.judge(f"{GOOD}\n{line}\n\n{MORE}")
    assert kept and lost == len(line) and clean == f"{GOOD}\n\n{MORE}"


@pytest.mark.parametrize("text", [
    "हमारा गाँव एक छोटी नदी के किनारे बसा है।\nयहाँ के लोग सुबह जल्दी उठकर खेतों में काम करते हैं।",
    "هل زرت السوق القديم في وسط المدينة؟\nيفتح التجار أبوابهم كل صباح قبل أن ترتفع الشمس.",
])
def test_sound_texts_in_other_scripts_are_kept_whole(text):
    *_, kept, lost, clean = quality.judge(text)
    assert kept and lost == 0 and clean == text


def test_a_document_that_loses_most_of_its_text_goes():
    assert not quality.judge(GOOD + "\n" + "\n".join(f"Item {i} | size {i} | price {i} | buy" for i in range(9)))[6]
    assert quality.judge(None)[:7] == (0, 0, 0, 0, 0, True, False)


@pytest.fixture(scope="module")
def counted():
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    return tokenizer, token_counts.WordCounts(tokenizer, token_counts.whole_tokens(tokenizer))


@settings(max_examples=500, deadline=None)
@given(text=ODD)
def test_token_counts_equal_the_library(counted, text):
    tokenizer, counts = counted
    assert sum(map(counts.__getitem__, token_counts.UNITS.findall(text))) == len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def codec():
    path = vocabulary("piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceCodec(pieces.read_model(path))


@settings(max_examples=500, deadline=None)
@given(text=ODD | st.text(max_size=30).filter(lambda t: all(unicodedata.category(c) != "Cs" for c in t)))
def test_pieces_equal_the_library_and_decode_back(codec, text):
    library, own = codec
    ids = own.encode(text)
    assert ids == library.encode(text)
    assert own.decode(ids) == text.replace(pieces.MARK, " ")


def test_only_pieces_of_several_characters_are_checked_against_the_one_before(codec):
    library, own = codec
    own.clear(), own.beside.clear()
    text = "Flour mills  ground rye,\nbarley and unhusked oats through the wintertime. "
    assert own.encode(text) == library.encode(text)
    assert own.beside and all(len(piece) > 1 for _, piece in own.beside)


def scored_model(scores: dict[str, float], byte_pieces: bool, **rules) -> bytes:
    """A small unigram vocabulary made up for the test."""
    model = model_format.ModelProto()
    kind = model_format.ModelProto.SentencePiece
    for piece, which in [("<unk>", kind.UNKNOWN), ("<s>", kind.CONTROL), ("</s>", kind.CONTROL)]:
        model.pieces.add(piece=piece, type=which)
    for b in range(256 * byte_pieces):
        model.pieces.add(piece=f"<0x{b:02X}>", type=kind.BYTE)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score, type=kind.USER_DEFINED if piece == "b½" else kind.NORMAL)
    model.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = byte_pieces
    for name, value in rules.items():
        setattr(model.normalizer_spec, name, value)
    return model.SerializeToString()


@settings(max_examples=300, deadline=None)
@given(
    scores=st.dictionaries(st.text(st.sampled_from("abcé▁"), min_size=1, max_size=4) | st.just("b½"),
                           st.sampled_from([-1.0, -2.0, -2.5, -3.7, -6.1]), min_size=1, max_size=25),
    texts=st.lists(st.text(st.sampled_from("aabbccé ½中😀\n"), max_size=40), max_size=4),
    repeat=st.sampled_from([1, 50]), byte_pieces=st.booleans(), squeeze=st.booleans(), prefix=st.booleans(),
)
def test_scored_pieces_equal_the_library(scores, texts, repeat, byte_pieces, squeeze, prefix):
    model = scored_model({"c": -2.0} | scores, byte_pieces, remove_extra_whitespaces=squeeze, add_dummy_prefix=prefix)
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.codec_of(model)
    for text in texts:
        ids = own.encode(text * repeat)
        assert ids == library.encode(text * repeat)
        assert own.decode(ids) == library.decode(ids)


@pytest.mark.parametrize("score, wins", [(-1.0, True), (0.15, True), (0.25, False), (2.0, False)])
def test_a_given_symbol_is_scored_by_its_bytes(score, wins):
    model = scored_model({"c": -2.0, "b½": -1.0, "ab": score}, False, add_dummy_prefix=False)
    ids = pieces.codec_of(model).encode("ab½c")
    assert ids == sentencepiece.SentencePieceProcessor(model_proto=model).encode("ab½c")
    assert ids == ([0, 4, 3] if wins else [5, 0, 3])


def test_a_scored_vocabulary_encodes_a_table(spark, scratch):
    path = f"{scratch}/small.model"
    with open(path, "wb") as f:
        f.write(scored_model({"▁": -2.0, "a": -2.0, "b": -2.0, "▁ab": -3.0}, True, remove_extra_whitespaces=False))
    docs = spark.createDataFrame([(1, "ab  ba"), (2, None), (3, ""), (None, "é"), (1, "ab  ba")], "doc_id long, text string")
    encoded = pieces.encode_documents(docs, path)
    assert all(r["round_trip"] for r in encoded.collect())
    assert sorted(r["text"] for r in pieces.decode_documents(encoded, path).collect()) == ["", "", "ab  ba", "ab  ba", "é"]
    assert pieces.encode_documents(docs.limit(0), path).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    model = model_format.ModelProto.FromString(scored_model({"a": -1.0}, False))
    model.trainer_spec.model_type = model_format.TrainerSpec.WORD
    with pytest.raises(ValueError, match="WORD"):
        pieces.codec_of(model.SerializeToString())


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<div id="top-menu"><a href="/">Home</a> <a href="/b">B</a></div><nav><ul><li>x<li>y</ul></nav>%s
<section class="comments"><p>I disagree with all of this, and I have a lot to say about the matter at hand.</p></section>
<footer>&copy; us</footer></body></html>"""


def test_an_article_is_kept_whole():
    page = PAGE % "<article><h1>Flour &amp; water</h1><p>One<br>two  <b>th</b>ree.<p>a < b</p><aside>Ad</aside><form>Name</form></article>"
    assert html_text.main_text(page) == "Flour & water\n\nOne two three.\n\na < b"


def test_without_an_article_element_the_longest_surge_is_kept():
    body = "<div><p>%s</p><p>Yes.</p><p>%s</p></div><div><a href=x>%s</a></div>" % (GOOD, GOOD, "link " * 50)
    assert html_text.main_text(PAGE % body) == f"{GOOD}\n\nYes.\n\n{GOOD}"


TEASER = "<article><h3><a href=x>More</a></h3><p>A teaser of another story, which says a little about it and then stops.</p></article>"
LINKS = "<ul>%s</ul>" % ("<li><a href=x>Another page</a></li>" * 9)


@pytest.mark.parametrize("between", [
    "<div class='ad'>Buy.</div>", "<aside>Facts.</aside>", LINKS, TEASER, "<ul>%s</ul>" % ("<li>2 eggs</li>" * 9),
])
@pytest.mark.parametrize("page", ["<div>%s</div>", "<main><div>%s</div></main>", "%s"])
def test_a_story_beside_teasers_is_joined_across_what_interrupts_it(page, between):
    story = page % f"<p>{GOOD}</p><p>{GOOD}</p>{between}<p>The end. {GOOD}</p>"
    text = html_text.main_text(PAGE % (story + TEASER * 3))
    assert text.startswith(f"{GOOD}\n\n{GOOD}\n\n") and text.endswith(f"\n\nThe end. {GOOD}")
    assert "teaser" not in text and text.count("2 eggs") == between.count("2 eggs")


def test_text_after_a_list_of_links_in_another_box_is_no_story():
    assert html_text.main_text(f"<div><p>{GOOD}</p><p>{GOOD}</p></div>{LINKS}<div><p>{GOOD}</p></div>") == f"{GOOD}\n\n{GOOD}"


@pytest.mark.parametrize("page", [
    "<div class='content no-sidebar'>%s</div>", "<article class='post comments-open'>%s</article>", "<div class='modal'>%s</div>",
    "<article><section id='market-share'>%s</section></article>", "<div><section id='related-work'>%s</section></div>",
])
def test_names_that_only_contain_a_furniture_word_lose_no_text(page):
    text = html_text.main_text(page % f"<h2 id='search'>Mills</h2><p>{GOOD}</p><div class='wide ad-slot-2'>Buy flour now.</div>")
    assert text.startswith(f"Mills\n\n{GOOD}") and ("Buy" in text) == ("modal" in page)


@pytest.mark.parametrize("tag", ["main", "article"])
def test_marked_text_never_loses_to_longer_text_outside(tag):
    outside = f"<p>{MORE} {GOOD}</p>" * 5
    for name in ("reader-comments", "thoughts"):
        assert html_text.main_text(f"<{tag}><p>{GOOD}</p><p>{MORE}</p></{tag}><div id='{name}'>{outside}</div>") == f"{GOOD}\n\n{MORE}"


def test_a_story_keeps_its_links_and_ends_with_its_box():
    story = f"<h2><a href=x>The mill</a></h2><p>{GOOD}</p><p><a href=y>A map of the river</a></p><p>{MORE}</p>"
    page = f"<div>{story}</div><div>(c) 2024 The Mill Society</div>"
    assert html_text.main_text(page) == f"The mill\n\n{GOOD}\n\nA map of the river\n\n{MORE}"


@pytest.mark.parametrize("page", [None, "", "<![foo[", "<a", "<!--", "<nav>never closed", "<p", "<div class='x>"])
def test_odd_pages_give_no_text(page):
    assert html_text.main_text(page) == ""


def test_a_lone_angle_bracket_is_text():
    assert html_text.main_text("<") == "<"


def test_an_open_menu_ends_where_the_article_begins():
    assert html_text.main_text("<nav>menu<article>Text.") == "Text."
