"""Labelled example pages, from which the page model learns how articles are laid out.

The pages are made up for this purpose. Each line of a layout is an element: its depth in
dots, ``+`` if its text belongs to the article, its tag with classes, and how many words its
text has. Filler words stand for the text, since only amounts of text are learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LAYOUTS = """
body
.nav
..ul
...li a 1
...li a 1
...li a 2
.div.ad 9
.article +
..h1 + 8
..p + 60
..p + 3
..p + 90
.footer 9

body
.nav
..ul
...li a 1
...li a 1
.div.ad 12
.article +
..h1 + 1
..p + 2
..p + 4
..p + 45
..p + 1
.footer 12

body
.main +
..h1 + 1
..h2 + 1
..p + 3
..p + 14
..h2 + 2
..p + 90
.aside
..p 12
.footer
..p 6

body
.header.site-header
..div.logo a 2
..nav.menu
...li a 1
...li a 1
.main +
..article.post +
...h1.title + 7
...p + 40
...h2 + 4
...p + 70
...ul +
....li + 12
....li + 9
...section.comments
....h3 2
....div.comment
.....p 25
....div.comment
.....p 40
.....p 12
..aside.sidebar
...h4 2
...li a 5
...li a 6
.footer.site-footer
..p 12

body
.div.cookie-notice 25
.div.topbar
..a a 2
..a a 1
.div.container
..div.breadcrumbs a 4
..div.content +
...h1 + 9
...div.entry +
....p + 80
....p + 30
....blockquote + 25
....div.advert 10
....p + 55
...form.search 4
...div.share a 4
..div.sidebar
...div.widget 20
...div.related a 12
.div.footer 15

body
.div#header 6
.div#navigation
..ul
...li a 2
...li a 2
.table
..tr
...td.menu a 8
...td.main +
....h2 + 6
....p + 65
....p + 45
...td.right 12
.div#footer 10

body
.nav.navbar a 8
.div.banner 7
.main.content +
..p + 100
..p + 35
..pre + 30
..table +
...tr +
....td + 3
....td + 4
.form.newsletter 10
.div#comments
..h2 1
..p 30
..p 45
..div.reply
...p 20
.footer a 10

body +
.h1 + 6
.p + 50
.p + 70
.div.popup 15
.div.promo 12

body
.header
..h1 a 3
.section.article-body +
..header +
...h1 + 8
..p + 15
..p + 85
..figure +
...figcaption + 9
..div.author-notice 8
..aside.related a 9
.section.comments
..h2 1
..p 35
..p 50

body
.nav
..ul
...li a 1
...li a 1
.article +
..h1 + 3
..p + 40
..ul +
...li + 2
...li + 2
...li + 5
..p + 30
..p + a 6
..p + 25
.footer 3

body
.nav
..ul
...li a 1
...li a 2
.div +
..h1 + 2
..p + 25
..ol +
...li + 5
...li + 4
...li + 7
..ul +
...li + a 5
...li + 3
..p + 15
.footer a 4

body
.nav
..ul
...li a 1
...li a 1
.article +
..h1 + 2
..p + 60
..p + 30
.ol.commentlist
..li.comment
...p 50
..li.comment
...p 80
..li.comment
...p 40
.footer 3

body
.nav a 6
.main +
..h1 + 2
..p + 50
.ul.comments
..li
...p 45
..li
...p 70
.footer 4
"""


def example_pages(copies: int = 60, seed: int = 3) -> Iterator[list[tuple[int, bool, str, list[str], int, int]]]:
    """Pages as elements ``(parent, in the article, tag, class words, words, linked words)``.

    Each layout comes ``copies`` times with other amounts of text, and in half of them
    without its classes.
    """
    rng = np.random.default_rng(seed)
    for copy in range(copies):
        for layout in LAYOUTS.strip().split("\n\n"):
            page, above = [], {}
            for line in layout.splitlines():
                element = line.lstrip(".")
                depth = len(line) - len(element)
                name, *rest = element.split()
                tag, *marks = name.replace("#", ".").split(".")
                words = int(int(rest[-1]) * rng.uniform(0.3, 2.5)) + 1 if rest and rest[-1].isdigit() else 0
                marks = [w for m in marks for w in m.split("-")] if copy % 2 == 0 else []
                above[depth] = len(page)
                page.append((above.get(depth - 1, -1), "+" in rest, tag, marks, words, words if "a" in rest else 0))
            yield page
