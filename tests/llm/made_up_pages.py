"""Synthetic HTML pages with known article text, random layouts and random boilerplate."""

from random import Random

STYLES = ("semantic", "named", "generated", "nameless", "table", "sections")
# The HTML tag and CSS class that can identify each part of a page.
PARTS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "main-menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad-slot"),
    "sidebar": ("aside", "sidebar"),
    "article": ("article", "post"),
    "comments": ("section", "comments"),
    "comment": ("div", "comment"),
    "footer": ("footer", "site-footer"),
    "wrapper": ("div", "container"),
}


class PageGenerator:
    """Generate a single page. ``blocks`` collects the article's text blocks in document order."""

    def __init__(self, seed, style):
        self.random = Random(seed)
        self.style = style
        self.blocks = []
        self.generated_names = {
            part: f"x{self.random.randrange(16**4):04x}q" for part in PARTS
        }

    def words(self, min_words, max_words):
        lengths = self.random.choices(
            range(2, 10), k=self.random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.random.choices("aeiounrstlhd", k=length)) for length in lengths
        )

    def prose(self, min_sentences, max_sentences):
        count = self.random.randint(min_sentences, max_sentences)
        return " ".join(
            f"{self.words(3, 9).capitalize()}, {self.words(3, 9)}."
            for _ in range(count)
        )

    def several(self, factory, min_count, max_count):
        return "".join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def perhaps(self, markup):
        return self.random.choice([markup, ""])

    def part(self, name, markup):
        tag, class_name = PARTS[name]
        if self.style == "semantic":
            return f'<{tag} class="{class_name}">{markup}</{tag}>'
        if self.style == "sections":
            return f"<section>{markup}</section>"
        classes = {"named": class_name, "generated": self.generated_names[name]}
        return (
            f'<div class="{classes[self.style]}">{markup}</div>'
            if self.style in classes
            else f"<div>{markup}</div>"
        )

    def wrapped(self, markup):
        for _ in range(self.random.randint(0, 2)):
            markup = self.part("wrapper", markup)
        return markup

    def content(self, tag, text):
        self.blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def links(self):
        return (
            "<ul>"
            + self.several(lambda: f'<li><a href="/">{self.words(1, 6)}</a></li>', 3, 9)
            + "</ul>"
        )

    def paragraph(self):
        return self.content("p", self.prose(1, 6))

    def advert(self):
        return self.part("advert", f'<a href="/buy">{self.prose(1, 1)}</a>')

    def insert(self):
        factories = [
            lambda: self.content("h2", self.words(2, 6)),
            lambda: self.content("blockquote", self.prose(1, 2)),
            lambda: "<ul>"
            + self.several(lambda: self.content("li", self.words(2, 9)), 2, 5)
            + "</ul>",
            self.advert,
        ]
        return self.random.choice(factories)() if self.random.random() < 0.3 else ""

    def body(self):
        return self.paragraph() + self.several(
            lambda: self.insert() + self.paragraph(), 0, 5
        )

    def article(self):
        headline = self.content(
            self.random.choice(["h1", "h1", "h2"]), self.words(3, 9)
        )
        if self.random.random() < 0.5:
            return self.part("article", headline + self.body())
        containers = self.several(
            lambda: self.part("wrapper", self.body()) + self.perhaps(self.advert()),
            1,
            3,
        )
        return self.part("article", headline + containers)

    def comments(self):
        def make_comment():
            author = (
                f'<div><a href="/user">{self.words(1, 2)}</a> {self.words(2, 3)}</div>'
            )
            comment_html = author + self.several(
                lambda: f"<p>{self.prose(1, 4)}</p>", 1, 2
            )
            return (
                f"<li>{comment_html}</li>"
                if as_list
                else self.part("comment", comment_html)
            )

        as_list = self.random.random() < 0.3
        thread = self.several(make_comment, 1, 12)
        return self.part(
            "comments",
            f"<h3>{self.words(1, 2)}</h3>"
            + (f"<ol>{thread}</ol>" if as_list else thread),
        )

    def page(self):
        site_title = self.random.choice(
            ['<h1><a href="/">{}</a></h1>', "<b>{}</b>"]
        ).format(self.words(1, 3))
        header = self.part(
            "header",
            f"{site_title}<p>{self.prose(1, 1)}</p>" + self.part("menu", self.links()),
        )
        notice = self.perhaps(
            self.part(
                "notice",
                f"<p>{self.prose(1, 4)}</p><button>{self.words(1, 2)}</button>",
            )
        )
        sidebar = self.part(
            "sidebar",
            f"<h3>{self.words(1, 3)}</h3><p>{self.prose(1, 4)}</p>{self.links()}",
        )
        form = f"<form><p>{self.prose(1, 2)}</p><label>{self.words(1, 2)}</label><input></form>"
        footer = self.part(
            "footer", f"<p>{self.prose(1, 3)}</p>{self.perhaps(self.links())}"
        )
        columns = [
            self.wrapped(
                self.article() + self.perhaps(self.comments()) + self.perhaps(form)
            ),
            sidebar,
        ]
        self.random.shuffle(columns)
        if self.style == "table":
            body = f"<table><tr><td>{header}<tr><td>{'<td>'.join(columns)}<tr><td>{footer}</table>"
        else:
            body = self.wrapped(
                header
                + self.perhaps(self.advert())
                + self.wrapped("".join(columns))
                + footer
            )
        return f"<html><head><title>{self.words(2, 4)}</title></head><body>{notice}{body}</body></html>"


def generate_page_and_article(seed, style):
    """Return the HTML of a page in one of the :data:`STYLES` and its expected article text."""
    generator = PageGenerator(seed, style)
    return generator.page(), " ".join(generator.blocks)
