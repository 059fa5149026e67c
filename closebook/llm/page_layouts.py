"""Synthetic labelled training pages, generated by placing crawled text in random layouts.

Crawled pages are unlabelled, and those that mark up their article are not representative of those that do not. The
labeller is therefore also trained on generated pages that use semantic tags, descriptive class names, or neither.
"""

import random
from collections.abc import Sequence
from html import escape

from closebook.llm.html_blocks import HINT_WORDS

# Private-use character that prefixes every article block. It is stripped before training.
ARTICLE_MARKER = "\ue000"

# Typical wording for each kind of boilerplate.
_BOILERPLATE_PHRASES = {
    "edge": "All rights reserved. © Copyright 2024. Privacy policy · Terms of use · Contact us",
    "notice": "We use cookies to improve your experience. By continuing to use this site you accept our policy.",
    "advert": "Advertisement: buy now and save 50% with this sponsored offer. Click here!",
    "action": "Subscribe to our newsletter. Sign up with your email, log in or share this",
    "talk": "Comments (12) Reply Posted 3 days ago by user42 said: Leave a comment",
}
_SEMANTIC_TAGS = {"menu": "nav", "side": "aside", "action": "form"}
_NEUTRAL_CLASS_NAMES = ("", "", "row", "col", "box", "wrap", "inner", "c7", "x1")


class PageGenerator:
    """Generates random HTML pages whose text is sampled as contiguous slices of `words`."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        self._words = [
            escape(word)
            for word in words or " ".join(_BOILERPLATE_PHRASES.values()).split()
        ]
        self._random = random.Random(seed)
        self._tagged = self._named = 0.0

    def page(self) -> str:
        """Generate the HTML for the next page. A small fraction of pages have no article."""
        self._tagged, self._named = self._pick(
            (1, 1), (1, 1), (1, 0.5), (0.5, 1), (0, 1), (0, 1), (0, 0.6), (0, 0)
        )
        main_column = self._some(
            0.15, self._menu, self._advert, self._notice
        ) + self._some(0.96, self._article)
        main_column += self._some(
            0.25, self._advert, self._form, self._sidebar
        ) + self._some(0.5, self._comments)
        if self._chance(0.5):
            main_column = self._box(main_column, "story", "main")
        columns = [
            self._some(0.25, self._sidebar),
            main_column,
            self._some(0.4, self._sidebar),
        ]
        content = "".join(columns)
        if self._chance(0.1):
            last_row = self._some(0.5, lambda: f"<tr><td>{self._filler('edge', 12)}")
            content = f"<table><tr><td>{'<td>'.join(columns)}{last_row}</table>"
        elif self._chance(0.4):
            content = self._box(
                content, self._pick(None, None, "story", "story", "side")
            )
        header = self._some(0.6, self._masthead, self._menu) + self._some(
            0.3, self._notice, self._advert
        )
        body = (
            header
            + content
            + self._some(0.2, self._advert, self._form)
            + self._some(0.85, self._footer)
        )
        body += self._some(0.15, self._notice)
        if self._chance(0.3):
            body = self._pick(
                self._box(body),
                self._box(body, self._pick(*HINT_WORDS)),
                f"<form>{body}</form>",
            )
        if self._chance(0.05):
            body = self._pick(self._article, self._paragraph, self._story)()
        return f"<html><body>{body}</body></html>" if self._chance(0.9) else body

    def _article(self) -> str:
        title = self._some(
            0.9,
            lambda: self._marked(
                self._pick("h1", "h1", "h1", "h1", "h2"), self._prose(1, 14)
            ),
        )
        title += self._some(
            0.25 * self._named, lambda: self._named_box(self._prose(2, 8), "action")
        )
        if self._chance(0.2):
            title = self._box(title, "edge", "header")
        body = (
            self._box(self._story(), "story", "section")
            if self._chance(0.35)
            else self._story()
        )
        body += self._some(
            0.15 * self._named, self._menu, self._footer, self._comments, self._form
        )
        if self._chance(0.1):
            return title + self._pick(body, self._box(body, "story", "article"))
        return self._box(
            title + body, "story", self._pick("article", "article", "main")
        )

    def _story(self) -> str:
        count = self._pick(1, 2, 3, 4, 5, 7, 10, 24)
        extras_prob = self._pick(0, 0.1, 0.3)
        noise_prob = self._pick(0, 0, 0.1)
        tag = self._pick(*"pppppp", "div", "br")
        use_sections = self._chance(0.2)
        parts = []
        for _ in range(count):
            noise = self._some(
                noise_prob * self._named,
                self._advert,
                self._sidebar,
                self._form,
                self._notice,
                named=True,
            )
            inner_noise, trailing_noise = self._pick(
                (noise, ""), ("", noise + self._some(noise_prob / 2, self._menu))
            )
            part = (
                self._some(extras_prob, self._subheading)
                + self._paragraph(tag)
                + inner_noise
            )
            part += self._some(extras_prob, self._display)
            parts.append(
                (self._box(part, None, "section") if use_sections else part)
                + trailing_noise
            )
        return "".join(parts)

    def _paragraph(self, tag: str = "p") -> str:
        text = self._prose(1, self._pick(4, 30, 80, 80, 200))
        if self._chance(0.2):
            text += f" <a href=/>{self._prose(1, 5)}</a> {self._prose(3, 30)}"
        return (
            f"{ARTICLE_MARKER}{text}<br><br>"
            if tag == "br"
            else self._marked(tag, text)
        )

    def _subheading(self) -> str:
        return self._marked(self._pick("h2", "h2", "h3", "h4", "h5"), self._prose(1, 8))

    def _display(self) -> str:
        common = self._pick(
            "ul li", "ol li", "blockquote", "blockquote p", "pre", "table tr td"
        )
        rare = self._pick(
            "ul li p",
            "table tbody tr td",
            "table thead tr th",
            "dl dd",
            "dl dt",
            "figure figcaption",
        )
        *ancestors, leaf = self._pick(common, common, rare).split()
        inner = "".join(
            self._marked(leaf, self._prose(1, self._pick(3, 25)))
            for _ in range(self._pick(1, 1, 2, 4))
        )
        return "".join(
            [
                *(f"<{tag}>" for tag in ancestors),
                inner,
                *(f"</{tag}>" for tag in reversed(ancestors)),
            ]
        )

    def _masthead(self) -> str:
        tag = self._pick("div", "div", "h1", "h2", "p")
        name = self._prose(1, 4)
        brand = f"<{tag}>{self._pick(name, f'<a href=/>{name}</a>')}</{tag}>"
        return self._box(
            brand + self._some(0.4, self._menu, lambda: self._filler(None, 14)),
            "edge",
            "header",
        )

    def _footer(self) -> str:
        extras = self._some(0.35, self._menu, lambda: self._filler("edge", 60))
        return self._box(extras + self._filler("edge", 25), "edge", "footer")

    def _menu(self) -> str:
        return self._box(self._links(2), "menu")

    def _sidebar(self) -> str:
        def build_panel() -> str:
            content = self._pick(
                self._links(10),
                self._filler(None, 70),
                self._links(8) + self._filler(None, 40),
            )
            content = self._some(0.7, self._heading) + content
            return self._pick(
                content, self._box(content), self._box(content, "story", "article")
            )

        return self._box(
            "".join(build_panel() for _ in range(self._pick(1, 1, 2, 3))), "side"
        )

    def _notice(self) -> str:
        button = self._pick("", f"<button>{self._prose(1, 2)}</button>", self._links(2))
        return self._box(
            self._filler("notice", 50) + button,
            "notice",
            self._pick("div", "div", "div", "dialog"),
        )

    def _advert(self) -> str:
        content = self._filler("advert", 35) + self._pick(
            "", "", f"<a href=/>{self._prose(1, 6)}</a>"
        )
        return self._box(content, "advert")

    def _form(self) -> str:
        fields = f"<label>{self._prose(1, 4)}</label><input><button>{self._prose(1, 2)}</button>"
        return self._box(
            self._some(0.5, self._heading, lambda: self._filler("action", 30)) + fields,
            "action",
        )

    def _comments(self) -> str:
        tag = self._pick("div", "div", "li", "article", "blockquote")
        hint = self._pick("talk", "talk", None)
        author = self._pick(
            "<div>{}</div>",
            "<b>{}</b>",
            "<a href=/>{}</a>",
            "<h4>{}</h4>",
            "<time>{}</time>",
            "",
        )
        text_hint = self._pick(None, "story")
        reply_link = self._pick("", "", "<a href=/>Reply</a>")

        def build_comment() -> str:
            text = "".join(
                f"<p>{self._prose(2, self._pick(25, 60, 120))}</p>"
                for _ in range(self._pick(1, 1, 1, 2))
            )
            text = (
                author.format(self._prose(1, 4))
                + (self._box(text, text_hint) if text_hint else text)
                + reply_link
            )
            return f"<li>{text}</li>" if tag == "li" else self._box(text, hint, tag)

        thread = "".join(build_comment() for _ in range(self._pick(1, 2, 3, 5, 9)))
        thread = self._some(0.7, lambda: self._heading("talk")) + (
            f"<ol>{thread}</ol>" if tag == "li" else thread
        )
        return self._box(thread + self._some(0.25, self._form), "talk", "section")

    def _heading(self, hint: str | None = None) -> str:
        tag = self._pick("h2", "h3", "h3", "h4", "div")
        return f"<{tag}>{self._prose(1, 3, hint)}</{tag}>"

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href=/>{self._prose(1, max_words)}</a>"
            for _ in range(self._random.randint(1, 7))
        ]
        list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        return self._pick(
            list_html,
            list_html,
            f"<div>{' | '.join(links)}</div>",
            f"<p>{'<p>'.join(links)}</p>",
        )

    def _filler(self, hint: str | None, max_words: int) -> str:
        return self._pick("{} ", "<p>{}</p>").format(self._prose(2, max_words, hint))

    def _prose(self, min_words: int, max_words: int, hint: str | None = None) -> str:
        words = (
            _BOILERPLATE_PHRASES[hint].split()
            if hint and self._chance(0.3)
            else self._words
        )
        start = self._random.randrange(len(words))
        count = self._random.randint(min_words, max_words)
        return " ".join((words[start : start + count] + words[:count])[:count])

    def _marked(self, tag: str, text: str) -> str:
        return f"<{tag}>{ARTICLE_MARKER}{text}</{tag}>"

    def _box(
        self, content: str, hint: str | None = None, tag: str | None = None
    ) -> str:
        """Wrap `content` using the page's markup style: a semantic tag, a descriptive class name, both or neither."""
        tag = (
            (tag or _SEMANTIC_TAGS.get(hint, "div"))
            if self._chance(self._tagged)
            else "div"
        )
        is_descriptive_tag = (
            tag not in ("div", "section", "blockquote") and hint != "talk"
        )
        if hint and self._chance(self._named * (0.4 if is_descriptive_tag else 1)):
            return self._named_box(content, hint, tag)
        return f"<{tag} class='{self._pick(*_NEUTRAL_CLASS_NAMES)}'>{content}</{tag}>"

    def _named_box(self, content: str, hint: str, tag: str = "div") -> str:
        prefix = self._pick("", "", "", "site-", "post-")
        return (
            f"<{tag} class='{prefix}{self._pick(*HINT_WORDS[hint])}'>{content}</{tag}>"
        )

    def _some(self, probability: float, *builders, named: bool = False) -> str:
        """Call each builder with the given probability, in random order, and concatenate the HTML.

        If `named` is set, the generated markup always identifies each element's role.
        """
        selected = [builder for builder in builders if self._chance(probability)]
        previous_named = self._named
        self._random.shuffle(selected)
        self._named = 1 if named else previous_named
        html = "".join(builder() for builder in selected)
        self._named = previous_named
        return html

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
