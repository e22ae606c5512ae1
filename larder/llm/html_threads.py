"""Detect reader comments and teasers by their repeated structure when no tag or class name identifies them.

A post is an element that starts or ends with a byline, or an article without a main heading. A thread is an
element that follows the main content and contains several posts with the same structure and little else.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

from larder.llm.html_blocks import Block, Element, Region

_POST_TAGS = frozenset({"article", "div", "li", "section"})
_TITLE_TAGS = frozenset({"caption", "dt", "figcaption", "h1", "h2", "h3", "td", "th"})
_MAX_BYLINE_CHARS = 60
_MIN_MESSAGE_CHARS = 20
_MAX_POST_DEPTH = 4


def find_thread_blocks(blocks: list[Block]) -> list[Block]:
    """Return the blocks that belong to a thread, skipping those already classified as boilerplate by their markup."""
    content_blocks = [
        block for block in blocks if block.element.region >= Region.UNMARKED
    ]
    candidates = sorted(
        _find_thread_candidates(content_blocks),
        key=lambda candidate: candidate[0].span.start,
    )
    if not candidates:
        return []
    content_blocks.sort(key=_get_block_position)
    title_pos = next(
        (
            _get_block_position(block)
            for block in content_blocks
            if block.element.tag == "h1"
        ),
        0,
    )
    prose_blocks = [
        block
        for block in content_blocks
        if _get_block_position(block) > title_pos
        and block.prose_chars > _MAX_BYLINE_CHARS
    ]

    thread_blocks, last_thread_end = [], 0
    for thread, post_tag in candidates:
        if thread.span.start >= last_thread_end and _follows_main_content(
            thread, post_tag, prose_blocks
        ):
            thread_blocks += content_blocks[_get_block_slice(thread, content_blocks)]
            last_thread_end = thread.span.stop
    return thread_blocks


def _find_thread_candidates(blocks: list[Block]) -> Iterator[tuple[Element, str]]:
    """Yield `(element, post_tag)` for each element that consists of posts with the same structure."""
    post_groups: dict[tuple[Element, str, int], set[Element]] = defaultdict(set)
    for index, block in enumerate(blocks):
        is_byline = len(block.text) <= _MAX_BYLINE_CHARS and not (
            block.ends_sentence or block.element.tag in _TITLE_TAGS
        )
        for post in _iter_post_containers(block):
            if post.tag == "article" or (
                is_byline and post.prose_chars - block.prose_chars >= _MIN_MESSAGE_CHARS
            ):
                for offset in (-1, 1):
                    if (
                        not 0 <= index + offset < len(blocks)
                        or _get_block_position(blocks[index + offset]) not in post.span
                    ):
                        post_groups[post.parent, post.tag, offset].add(post)
    for (parent, tag, _), posts in post_groups.items():
        other_chars = parent.prose_chars - sum(post.prose_chars for post in posts)
        if len(posts) > 1 and not parent.has_lead and other_chars <= _MAX_BYLINE_CHARS:
            yield parent, tag


def _iter_post_containers(block: Block) -> Iterator[Element]:
    element = block.element
    for _ in range(_MAX_POST_DEPTH):
        if element.parent is None or element.has_lead:
            return
        if element.tag in _POST_TAGS:
            yield element
        element = element.parent


def _follows_main_content(
    thread: Element, post_tag: str, prose_blocks: list[Block]
) -> bool:
    """Return whether the main content ends before the thread. A list among its paragraphs counts as content."""
    thread_slice = _get_block_slice(thread, prose_blocks)
    if not thread_slice.start:
        return False
    previous = prose_blocks[thread_slice.start - 1].element
    container = (previous.parent or previous).block
    if thread.span.start not in container.span:
        return previous.region >= thread.region
    has_more_content = (
        thread_slice.stop < len(prose_blocks)
        and _get_block_position(prose_blocks[thread_slice.stop]) in container.span
    )
    return (
        post_tag != "li"
        and not has_more_content
        and container.prose_chars - thread.prose_chars > 3 * _MAX_BYLINE_CHARS
    )


def _get_block_slice(element: Element, blocks: list[Block]) -> slice:
    return slice(
        *(
            bisect_left(blocks, bound, key=_get_block_position)
            for bound in (element.span.start, element.span.stop)
        )
    )


def _get_block_position(block: Block) -> int:
    return block.element.span.start
