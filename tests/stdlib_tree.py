"""The page tree driven by the standard library's tokenizer, to check the faster one."""

from html.parser import HTMLParser

from safra.operators.dom import Node, _TreeBuilder


class _StdlibFeed(HTMLParser):
    """Drives the same tree builder from the standard library tokenizer."""

    def __init__(self, builder):
        super().__init__(convert_charrefs=True)
        self.handle_starttag = builder.handle_starttag
        self.handle_startendtag = builder.handle_startendtag
        self.handle_endtag = builder.handle_endtag
        self.handle_data = builder.handle_data


def parse_with_stdlib(html: str) -> Node:
    """The same tree, tokenized by `html.parser` (slower; used to check `parse`)."""
    builder = _TreeBuilder()
    feed = _StdlibFeed(builder)
    feed.feed(html)
    feed.close()
    if builder.html is None:
        builder._ensure_html()
    return builder.root
