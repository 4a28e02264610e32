"""Main text of pages whose markup misleads: link lists in the article, odd names and elements."""

from __future__ import annotations

import time

import numpy as np

from reelhouse.llm.html_text import LABELLED_BLOCKS, main_text, train_tree

LONG = "The river rose again in the night and took the old bridge with it, so the village met in the school to talk. " * 3
TEXT = LONG.strip()


def text_of(page: str) -> str:
    table = np.array(LABELLED_BLOCKS, float)
    return main_text([page], train_tree(table[:, :-1], table[:, -1]))[0]


def test_word_counts_and_links_decide():
    links = "".join(f'<li><a href="/{i}">Another story number {i}</a></li>' for i in range(5))
    assert text_of(f"<main><p>{TEXT}</p><p>{TEXT}</p><div><ul>{links}</ul></div></main>") == f"{TEXT}\n{TEXT}"
    assert text_of(f'<div class="widget-text"><p>{TEXT}</p><p>{TEXT}</p><p>{TEXT}</p></div>').count(TEXT) >= 1


def test_names_of_wrappers_leave_the_article_alone():
    for wrapper in ('<div class="content has-sidebar">', '<div id="page" class="no-sidebar">', '<div class="sidebar-left">', "<form>"):
        assert text_of(f"{wrapper}<article><h1>The flood</h1><p>{TEXT}</p><p>It went on.</p></article>") == f"The flood\n{TEXT}\nIt went on."
    assert text_of("<aside><article><p>Read this too</p></article></aside>") == ""


def test_text_after_icons_stays():
    for icon in ('<svg-icon name="x"></svg-icon>', '<svg class="i"/>', "<title-bar></title-bar>", "<math/>", "<svg><path d='M0'/><text>no</text></svg>"):
        assert text_of(f"<article><p>{TEXT}</p>{icon}<p>{TEXT}</p></article>") == f"{TEXT}\n{TEXT}", icon


def test_long_text_beside_the_article_stays_out():
    others = "".join(f"<p>{TEXT}</p>" for _ in range(4))
    for start, end in (("<aside>", "</aside>"), ('<div class="cookie-notice">', "</div>"), ('<section id="comments">', "</section>"),
                       ("<footer>", "</footer>"), ("<div>", "</div>")):
        assert text_of(f"{start}{others}{end}<article><h1>The flood</h1><p>{TEXT}</p></article>{start}{others}{end}") == f"The flood\n{TEXT}"
    for start, end in (("<aside>", "</aside>"), ('<div class="comments">', "</div>")):
        assert text_of(f"<div><p>{TEXT}</p><p>{TEXT}</p></div>{start}{others}{end}") == f"{TEXT}\n{TEXT}"
        assert text_of(f"<article><p>{TEXT}</p>{start}{others}{end}</article>") == TEXT


def test_linked_paragraphs_and_short_sentences_stay():
    quote = '<blockquote><a href="/q">It was the highest water that anyone in the village had seen in sixty years</a></blockquote>'
    page = f'<article><p>{TEXT}</p><p>He said no.</p><p><a href="/a">Read the whole report here</a></p><p>{TEXT}</p>{quote}<p>Then it fell.</p></article>'
    assert text_of(page).split("\n") == [TEXT, "He said no.", "Read the whole report here", TEXT,
                                         "It was the highest water that anyone in the village had seen in sixty years", "Then it fell."]


def test_broken_markup_takes_linear_time():
    for part in ("<a ", "<a", "<!x ", "<svg ", "<script ", '<a b="', "<p title='", "</"):
        page = f"<article><p>{TEXT}</p>" + part * (1_000_000 // len(part))
        start = time.perf_counter()
        assert TEXT in text_of(page) and time.perf_counter() - start < 5, part
