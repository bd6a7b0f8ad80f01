"""Synthetic web pages with random layouts and known main text. Many class names and IDs are not in English."""

import random

from tests.llm.samples import random_text

BOILERPLATE_NAMES = "werbung kommentare seitenleiste hinweis publicidad barra-lateral sidebar ad teaser promo-x".split()
CONTENT_NAMES = "inhalt beitrag cuerpo texto rich-text side-note widget-text related-work body-copy".split()


def random_page(seed: int) -> tuple[str, str]:
    """Return a random page's HTML and its article text, one block per line."""
    rng, article_blocks = random.Random(seed), []

    def make_text(min_words: int, max_words: int, is_main: bool = False) -> str:
        text = random_text(rng.randint(min_words, max_words), rng.randrange(10**9))
        article_blocks.extend([text] * is_main)
        return text

    def make_element(names: list[str], inner_html: str) -> str:
        tag = rng.choice(["div", "div", "section"])
        return f"<{tag} {rng.choice(['class', 'id'])}='{rng.choice(names)}'>{inner_html}</{tag}>"

    def make_boilerplate() -> str:
        builders = (
            lambda: "<ul>"
            + "".join(
                f"<li><a href=/x>{make_text(2, 4)}</a>"
                for _ in range(rng.randint(2, 6))
            )
            + "</ul>",
            lambda: f"<p>{make_text(8, 60)}</p>",
            lambda: f"<h3>{make_text(2, 3)}</h3><div><p>{make_text(8, 60)}</p></div>",
        )
        return make_element(
            BOILERPLATE_NAMES,
            "".join(rng.choice(builders)() for _ in range(rng.randint(1, 3))),
        )

    def make_passage() -> str:
        inner_html = f"<h2>{make_text(2, 5, True)}</h2>" if rng.random() < 0.4 else ""
        inner_html += "".join(
            f"<p>{make_text(10, 80, True)}</p>" for _ in range(rng.randint(1, 3))
        )
        return (
            make_element(CONTENT_NAMES, inner_html)
            if rng.random() < 0.5
            else inner_html
        )

    def make_optional_boilerplate() -> str:
        return "".join(make_boilerplate() for _ in range(rng.randint(0, 2)))

    headline = f"<h1>{make_text(3, 8, True)}</h1>"
    tag = rng.choice(["article", "main", "div"])
    body = make_passage() + "".join(
        make_passage() if rng.random() < 0.7 else make_boilerplate()
        for _ in range(rng.randint(1, 5))
    )
    page = f"<{tag}>{headline}{body}</{tag}>"
    for _ in range(rng.randint(1, 3)):
        page = f"<div>{make_optional_boilerplate()}{page}{make_optional_boilerplate()}</div>"
    return page, "\n".join(article_blocks)
