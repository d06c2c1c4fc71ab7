"""Synthetic pages and their main text, used as training data until real pages are labelled.

Common layouts are filled with random words, since the classifier only uses structural features.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from hyphae.sources.tables import create_small_df

PAGES_PER_LAYOUT = 40

# Layout placeholders: {other:3-9} is 3 to 9 words of boilerplate, {main:3-9} is 3 to 9 words of
# main text, {links} is a link list, {bar} is a navigation bar, {body} is a few article blocks, and
# {jumble} is a random mix of article blocks and link lists.
_LAYOUTS = (
    """<header><h1>{other:1-4}</h1><p>{other:3-14}</p></header><nav>{links}</nav>
    <div class="advert">{other:3-30}</div><article><h1>{main:1-14}</h1>{body}</article>
    <aside><h3>{other:1-3}</h3><p>{other:10-70}</p>{links}</aside><footer>{other:3-40}</footer>""",
    """<div class="cookie-notice"><p>{other:10-50}</p></div><div>{links}</div><p>{other:2-60}</p>
    <main><article><header><h1>{main:2-12}</h1><p>{other:2-20}</p></header>{body}
    <div class="promo"><p>{other:3-40}</p></div>{body}<div class="share">{links}</div>
    <footer><p>{other:3-20}</p></footer></article><h2>{other:1-3}</h2><p>{other:5-90}</p></main>
    <div>{other:3-20}</div>""",
    """<div id="masthead">{other:1-5}</div><div id="menu">{links}</div>
    <div id="content"><h1>{main:1-12}</h1>{body}{links}<div id="comments"><h3>{other:1-3}</h3>
    <p>{other:2-90}</p><p>{other:2-90}</p><form><p>{other:2-20}</p></form></div></div>
    <div><h3>{other:1-3}</h3><p>{other:5-60}</p></div><div>{other:3-25}</div>""",
    """<div>{links}</div><main><h1>{main:1-12}</h1>{body}<aside><p>{other:5-50}</p></aside>{body}
    {links}</main><section><h2>{other:1-4}</h2><div>{other:5-80}</div></section>""",
    """<div>{other:1-4}</div><div>{bar}</div><h1>{main:2-12}</h1><p>{main:25-120}</p>{body}
    <p>{main:25-120}</p>{links}<p>{bar}</p><div>{other:3-12}</div>""",
    """<table><tr><td>{links}<td><h2>{main:2-12}</h2><div>{main:25-150}</div>
    <div>{main:25-150}</div><td>{links}<div>{other:2-10}</div>{links}</table><p>{other:3-10}</p>""",
    """<header><h1>{other:1-4}</h1><p>{other:3-30}</p></header><nav>{links}</nav>
    <div><h1>{main:2-12}</h1>{body}</div>
    <div class="sidebar"><p>{other:10-80}</p></div><footer><p>{other:3-40}</p></footer>""",
    "<article>{jumble}</article>",
    "<main>{jumble}</main>",
    '<div class="post">{jumble}</div>',
    "<div>{bar}</div><h1>{main:1-12}</h1>{body}{links}<p>{main:25-120}</p>{links}",
    "{body}",
)
_BODY_BLOCKS = (
    "<p>{main:1-6}</p>",
    "<p>{main:7-40}</p>",
    "<p>{main:40-250}</p>",
    "<p>{linked:2-60}</p>",
    "<h2>{main:1-9}</h2><p>{main:10-120}</p>",
    "<p>{main:10-60}</p><ul><li>{main:1-15}<li>{main:1-15}</ul>",
    "<ol><li>{linked:12-40}<li>{main:1-15}</ol>",
    "<blockquote>{main:5-50}</blockquote>",
)
_LOOSE_BLOCKS = (
    *(
        f"<{tag}>{{main:{size}}}</{tag}>"
        for tag in ("p", "h3", "li")
        for size in ("1-4", "5-90")
    ),
    *("<p>{linked:8-60}</p>", "{links}", "{links}"),
)
_LINK = '<li><a href="/">{other:1-6}</a></li>'
_SLOT = re.compile(r"\{(\w+)(?::(\d+)-(\d+))?\}")


def generate_example_page(layout: str, rng: random.Random) -> dict[str, str]:
    """Generate the `html` and `main_text` of one page from a layout template."""
    main_blocks = []

    def fill_slot(slot: re.Match) -> str:
        kind, min_words, max_words = slot.groups()
        if kind == "links":
            return f"<ul>{_SLOT.sub(fill_slot, _LINK * rng.randint(2, 6))}</ul>"
        if kind == "bar":
            return _SLOT.sub(
                fill_slot,
                " | ".join(['<a href="/">{other:1-1}</a>'] * rng.randint(2, 7)),
            )
        if kind in ("body", "jumble"):
            blocks = _BODY_BLOCKS if kind == "body" else _LOOSE_BLOCKS
            return _SLOT.sub(
                fill_slot, "".join(rng.choices(blocks, k=rng.randint(1, 6)))
            )
        lengths = rng.choices(
            range(3, 10), k=rng.randint(int(min_words), int(max_words))
        )
        words = [
            "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
        ]
        if kind != "other":
            main_blocks.append(" ".join(words))
        if kind == "linked":
            words[0] = f'<a href="/">{words[0]}'
            words[min(rng.randrange(6), len(words) - 1)] += "</a>"
        return " ".join(words)

    html = f"<!DOCTYPE html><html><body>{_SLOT.sub(fill_slot, layout)}</body></html>"
    return {"html": html, "main_text": "\n\n".join(main_blocks)}


def generate_example_pages(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate `PAGES_PER_LAYOUT` pages per layout, with `html` and `main_text` columns."""
    rng = random.Random(seed)
    pages = [
        generate_example_page(layout, rng)
        for layout in _LAYOUTS
        for _ in range(PAGES_PER_LAYOUT)
    ]
    return create_small_df(spark, pages, "html string, main_text string").coalesce(1)
