"""Extract the main text of a page, using per-box importance scores from its site's style tree.

The style tree detects content that repeats across a site. It can't detect adverts or reader comments, which differ
on every page, and it gives no signal for single-page hosts. Those cases rely on the page's own markup.
"""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from haulsight.llm.page_layout import (
    ARTICLE,
    FURNITURE,
    HEADER,
    MAIN,
    PLAIN,
    STORY,
    SUSPECT,
    TITLE,
    Block,
    Box,
    Layout,
)

_MAX_LINK_DENSITY = 0.7
# A box with a headline counts as an article, not a teaser or byline, if it reaches this text fraction or length.
_MIN_ARTICLE_FRACTION = 1 / 3
_MIN_ARTICLE_LENGTH = 300
# Text fraction required when there is no headline.
_DOMINANT_TEXT_FRACTION = 0.6
# Bylines, dates and taglines are shorter than this.
_MIN_PROSE_LENGTH = 80
_MAX_ADVERT_LENGTH = 300
_MAX_NOTICE_LENGTH = 160

# Captions that English, German, French and Spanish sites use for adverts, comments and related articles.
_ADVERT_CAPTION = re.compile(
    "(?i)advertisement|sponsored(?: content)?|anzeige|werbung|publicité|publicidad"
)
_TRAILING_SECTION_CAPTION = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)|you (?:may|might) also like",
    re.IGNORECASE,
)
# Matches the start or end of a copyright notice in the same languages.
_COPYRIGHT_NOTICE = re.compile(
    r"^(?:©|copyright (?:©|\(c\)|\d{4})|\(c\) \d{4})"
    r"|(?:^|[.,|·–-] )(?:all rights reserved|alle rechte vorbehalten|tous droits réservés"
    r"|todos los derechos reservados)\.?$",
    re.IGNORECASE,
)
_LETTERS = re.compile(r"[^\W\d_]+")


def extract_main_text(
    layout: Layout, importance: Sequence[float], threshold: float
) -> str:
    """Return the article text, one block per line.

    A box is dropped if its ``importance`` is below ``threshold`` times the highest score in the article. The
    cutoff is relative so that a site whose pages are all identical keeps its text.
    """
    boxes = layout.boxes
    blocks = _drop_captioned_adverts(boxes, _drop_boilerplate(layout))
    blocks = _drop_comments(
        boxes, _drop_link_lists(_drop_trailing_sections(boxes, blocks))
    )
    blocks = _find_article_by_markup(MAIN, boxes, blocks) or blocks
    article_blocks = _find_article_by_markup(ARTICLE, boxes, blocks)
    blocks = article_blocks or blocks
    min_importance = threshold * max(
        (importance[block.box] for block in blocks), default=0
    )
    blocks = [block for block in blocks if importance[block.box] >= min_importance]
    if not article_blocks:
        blocks = _find_article_by_heuristics(boxes, _drop_copyright_notices(blocks))
    return "\n".join(block.text for block in blocks)


def _path_to_root(boxes: list[Box], box: int) -> list[int]:
    """Return the box indices from ``box`` up to the root."""
    path = [box]
    while path[-1]:
        path.append(boxes[path[-1]].parent)
    return path


def _propagate_to_descendants(boxes: list[Box], flags: list[bool]) -> list[bool]:
    """Flag every descendant of a flagged box, updating ``flags`` in place and returning it."""
    for index, box in enumerate(boxes):
        flags[index] = flags[index] or flags[box.parent]
    return flags


def _subtree_text_lengths(boxes: list[Box], blocks: list[Block]) -> list[int]:
    lengths = [0] * len(boxes)
    for block in blocks:
        lengths[block.box] += len(block.text)
    for index in range(len(boxes) - 1, 0, -1):
        lengths[boxes[index].parent] += lengths[index]
    return lengths


def _subtree_block_ranges(boxes: list[Box], blocks: list[Block]) -> list[range]:
    """Return the range of block positions covered by each box's subtree."""
    starts = [len(blocks)] * len(boxes)
    stops = [0] * len(boxes)
    for pos, block in enumerate(blocks):
        starts[block.box], stops[block.box] = min(starts[block.box], pos), pos + 1
    for index in range(len(boxes) - 1, 0, -1):
        parent = boxes[index].parent
        starts[parent], stops[parent] = min(starts[parent], starts[index]), max(
            stops[parent], stops[index]
        )
    return list(map(range, starts, stops))


def _find_enclosing_range(boxes: list[Box], ranges: list[range], block: Block) -> range:
    """Return the block range of the smallest box that contains ``block`` and at least one other block."""
    box = block.box
    while box and len(ranges[box]) == 1:
        box = boxes[box].parent
    return ranges[box]


def _find_intro_end(blocks: list[Block]) -> int:
    """Return the first block position after the headline, if any, and a minimum amount of prose."""
    start = next((pos for pos, block in enumerate(blocks) if block.heading == "h1"), 0)
    lengths = accumulate(
        0 if block.heading else len(block.text) - block.link_length
        for block in blocks[start:]
    )
    return next(
        (
            pos
            for pos, total in enumerate(lengths, start + 1)
            if total >= _MIN_PROSE_LENGTH
        ),
        len(blocks),
    )


def _exclude_blocks(positions: set[int], blocks: list[Block]) -> list[Block]:
    return [block for pos, block in enumerate(blocks) if pos not in positions]


def _find_headline(blocks: list[Block]) -> Block | None:
    return next((block for block in blocks if block.heading == "h1"), None)


def _is_prose(block: Block) -> bool:
    return len(block.text) >= _MIN_PROSE_LENGTH and block.text.endswith((".", "!", "?"))


def _drop_boilerplate(layout: Layout) -> list[Block]:
    """Drop blocks that the markup identifies as boilerplate, such as menus, adverts and comments.

    Classes and ids can mislead, as on a wrapper named ``sidebar-layout``, so they are ignored on article sections
    and on ancestors of the main content or headline. An article's own header keeps its headings and lead paragraph.
    """
    boxes = layout.boxes
    in_content = _propagate_to_descendants(
        boxes, [box.kind in (ARTICLE, MAIN) for box in boxes]
    )
    in_header = _propagate_to_descendants(
        boxes, [box.kind in (HEADER, TITLE) for box in boxes]
    )
    in_story = _propagate_to_descendants(
        boxes, [box.kind in (ARTICLE, MAIN, STORY) for box in boxes]
    )
    boilerplate = [
        box.kind == FURNITURE or (box.kind == HEADER and not nested)
        for box, nested in zip(boxes, in_story)
    ]
    in_boilerplate = _propagate_to_descendants(boxes, boilerplate)
    blocks = [block for block in layout.blocks if not in_boilerplate[block.box]]
    blocks = [
        block
        for block in blocks
        if block.heading or not in_header[block.box] or _is_prose(block)
    ]

    def drop_suspect_blocks(exempt_boxes: Sequence[int]) -> list[Block]:
        flags = [box.kind == SUSPECT for box in boxes]
        for box in exempt_boxes:
            flags[box] = False
        in_suspect = _propagate_to_descendants(boxes, flags)
        return [block for block in blocks if not in_suspect[block.box]]

    exempt_boxes = _path_to_root(
        boxes, next((index for index, box in enumerate(boxes) if box.kind == MAIN), 0)
    )
    exempt_boxes += _find_section_boxes(boxes, blocks)
    filtered = drop_suspect_blocks(exempt_boxes)
    if not any(
        block.heading == "h1" or in_content[block.box] for block in filtered
    ) and (headline := _find_headline(blocks)):
        return drop_suspect_blocks(exempt_boxes + _path_to_root(boxes, headline.box))
    return filtered


def _find_section_boxes(boxes: list[Box], blocks: list[Block]) -> list[int]:
    """The boxes that are named after their own heading, like ``social-history``, beside or in a plain one that is."""
    candidates = set()
    for block in blocks:
        if block.heading and not (
            _TRAILING_SECTION_CAPTION.fullmatch(block.text)
            or _ADVERT_CAPTION.fullmatch(block.text)
        ):
            label_words = _LETTERS.findall(
                boxes[block.box].label.partition(".")[2].lower()
            )
            if label_words and label_words == _LETTERS.findall(block.text.lower()):
                candidates.add(block.box)
    plain_sections = {index for index in candidates if boxes[index].kind == PLAIN}
    containers = plain_sections | {boxes[index].parent for index in plain_sections}
    return [index for index in candidates if boxes[index].parent in containers]


def _drop_copyright_notices(blocks: list[Block]) -> list[Block]:
    """Drop trailing copyright notices that the page didn't wrap in a footer."""
    end = len(blocks)
    while (
        end
        and len(blocks[end - 1].text) <= _MAX_NOTICE_LENGTH
        and _COPYRIGHT_NOTICE.search(blocks[end - 1].text)
    ):
        end -= 1
    return blocks[:end]


def _drop_captioned_adverts(boxes: list[Box], blocks: list[Block]) -> list[Block]:
    """Drop small boxes that start with a caption like "Advertisement". Elsewhere, drop only non-heading captions."""
    captions = [
        pos for pos, block in enumerate(blocks) if _ADVERT_CAPTION.fullmatch(block.text)
    ]
    if not captions:
        return blocks
    ranges = _subtree_block_ranges(boxes, blocks)
    offsets = [0, *accumulate(len(block.text) for block in blocks)]
    dropped: set[int] = set()
    for pos in captions:
        enclosing = _find_enclosing_range(boxes, ranges, blocks[pos])
        is_small = offsets[enclosing.stop] - offsets[enclosing.start] < min(
            _MAX_ADVERT_LENGTH, offsets[-1] / 2
        )
        if (
            enclosing.start == pos
            and is_small
            and not _find_headline(blocks[pos : enclosing.stop])
        ):
            dropped.update(enclosing)
        elif not blocks[pos].heading:
            dropped.add(pos)
    return _exclude_blocks(dropped, blocks)


def _drop_trailing_sections(boxes: list[Box], blocks: list[Block]) -> list[Block]:
    """Drop sections with a heading like "3 comments", unless a regular section with matching markup follows."""
    captions = {
        pos
        for pos, block in enumerate(blocks)
        if block.heading and _TRAILING_SECTION_CAPTION.fullmatch(block.text)
    }
    if not captions:
        return blocks

    def get_signature(block: Block) -> tuple:
        return block.heading, boxes[block.box].label, boxes[block.box].parent

    ranges = _subtree_block_ranges(boxes, blocks)
    intro_end = _find_intro_end(blocks)
    dropped: set[int] = set()
    for pos in captions:
        caption = blocks[pos]
        stop = _find_enclosing_range(boxes, ranges, caption).stop
        end = next(
            (
                i
                for i in range(pos + 1, stop)
                if (blocks[i].heading or "h7") <= caption.heading
            ),
            stop,
        )
        is_content = (
            end < len(blocks)
            and end not in captions
            and get_signature(blocks[end]) == get_signature(caption)
        )
        if pos >= intro_end and not is_content:
            dropped.update(range(pos, end))
    return _exclude_blocks(dropped, blocks)


def _drop_comments(boxes: list[Box], blocks: list[Block]) -> list[Block]:
    """Drop reader comments, which HTML marks up as untitled ``article`` elements after the article's intro.

    A single such element may be the article body, so it is kept unless it follows prose in an enclosing
    ``article``. A box left with only its heading is also dropped.
    """
    articles = [index for index, box in enumerate(boxes) if box.kind == ARTICLE]
    if len(articles) < 2:
        return blocks
    ranges = _subtree_block_ranges(boxes, blocks)
    intro_end = _find_intro_end(blocks)
    title_lengths = _subtree_text_lengths(
        boxes, [block for block in blocks if block.heading in ("h1", "h2")]
    )
    untitled = [
        i
        for i in articles
        if ranges[i] and ranges[i].start >= intro_end and not title_lengths[i]
    ]
    # Start position of each box's nearest enclosing article.
    outer_starts = [len(blocks)]
    for box in boxes[1:]:
        parent_is_article = boxes[box.parent].kind == ARTICLE
        outer_starts.append(
            ranges[box.parent].start if parent_is_article else outer_starts[box.parent]
        )
    in_header = _propagate_to_descendants(
        boxes, [box.kind in (HEADER, TITLE) for box in boxes]
    )
    prose_offsets = [
        0,
        *accumulate(
            0 if block.heading or in_header[block.box] else len(block.text)
            for block in blocks
        ),
    ]

    def follows_outer_prose(index: int) -> bool:
        return (
            prose_offsets[ranges[index].start] - prose_offsets[outer_starts[index]]
            >= _MIN_PROSE_LENGTH
        )

    story_range = (
        _find_enclosing_range(boxes, ranges, headline)
        if (headline := _find_headline(blocks))
        else ranges[0]
    )
    thread = {
        index
        for index in untitled
        if intro_end <= story_range.stop <= ranges[index].start
    }
    comments = {index for index in untitled if follows_outer_prose(index)} | (
        thread if len(thread) > 1 else set()
    )
    in_comment = _propagate_to_descendants(
        boxes, [index in comments for index in range(len(boxes))]
    )
    comment_lengths = _subtree_text_lengths(
        boxes, [block for block in blocks if in_comment[block.box]]
    )
    body_lengths = _subtree_text_lengths(
        boxes,
        [block for block in blocks if not (in_comment[block.box] or block.heading)],
    )
    is_dropped = _propagate_to_descendants(
        boxes,
        [
            bool(comment_len and not body_len)
            for comment_len, body_len in zip(comment_lengths, body_lengths)
        ],
    )
    return [block for block in blocks if not is_dropped[block.box]]


def _drop_link_lists(blocks: list[Block]) -> list[Block]:
    """Drop boxes with a high link density. Headlines are kept because they often link to their own page."""
    excess_link_length: Counter[int] = Counter()
    for block in blocks:
        excess_link_length[block.box] += block.link_length - _MAX_LINK_DENSITY * len(
            block.text
        )
    return [
        block
        for block in blocks
        if excess_link_length[block.box] <= 0 or block.heading == "h1"
    ]


def _select_blocks_in_boxes(
    boxes: list[Box], blocks: list[Block], selected: set[int]
) -> list[Block]:
    """Return the blocks in the selected boxes, plus a directly preceding heading if it outranks the first block."""
    in_selected = _propagate_to_descendants(
        boxes, [index in selected for index in range(len(boxes))]
    )
    first = next(pos for pos, block in enumerate(blocks) if in_selected[block.box])
    add_heading = (
        first > 0
        and blocks[first - 1].heading
        and (blocks[first].heading or "h7") > blocks[first - 1].heading
    )
    return blocks[first - bool(add_heading) : first] + [
        block for block in blocks if in_selected[block.box]
    ]


def _find_article_by_markup(
    kind: str, boxes: list[Box], blocks: list[Block]
) -> list[Block]:
    """Return the blocks of the page's ``main`` or ``article`` element, or ``[]`` if it is missing or only a teaser."""
    lengths = _subtree_text_lengths(boxes, blocks)
    headline_lengths = _subtree_text_lengths(
        boxes, [block for block in blocks if block.heading == "h1"]
    )
    candidates = [
        index for index, box in enumerate(boxes) if box.kind == kind and lengths[index]
    ]
    best = max(
        candidates,
        key=lambda index: (headline_lengths[index] > 0, lengths[index]),
        default=None,
    )
    if best and (
        kind == MAIN
        or headline_lengths[best]
        or lengths[best] >= _MIN_ARTICLE_FRACTION * lengths[0]
    ):
        return _select_blocks_in_boxes(boxes, blocks, {best})
    return []


def _find_article_by_heuristics(boxes: list[Box], blocks: list[Block]) -> list[Block]:
    """Return the blocks of the smallest box with a headline and body text, or else with most of the page's text.

    Sibling boxes with the same label, such as further sections, are included.
    """
    lengths = _subtree_text_lengths(
        boxes, [block for block in blocks if not block.heading]
    )
    if not lengths[0]:
        return blocks
    min_body_length = min(_MIN_ARTICLE_FRACTION * lengths[0], _MIN_ARTICLE_LENGTH)
    # Map each box to itself if it has enough text, or else to the nearest ancestor that does.
    body_boxes = [0]
    for index, box in enumerate(boxes[1:], 1):
        body_boxes.append(
            index if lengths[index] >= min_body_length else body_boxes[box.parent]
        )
    candidates = {body_boxes[block.box] for block in blocks if block.heading == "h1"}
    # The site name may also be an h1, but its box is then an ancestor of the article's box.
    ancestors = set()
    for index in range(len(boxes) - 1, 0, -1):
        if index in candidates or index in ancestors:
            ancestors.add(boxes[index].parent)
    if candidates:
        article = max(sorted(candidates - ancestors), key=lengths.__getitem__)
    else:
        max_block_length = max(len(block.text) for block in blocks)
        min_total_length = max(
            _DOMINANT_TEXT_FRACTION * lengths[0], max_block_length + 1
        )
        total_lengths = _subtree_text_lengths(boxes, blocks)
        # A list or table may hold most of an article's text, but isn't an article by itself.
        wrappers = (
            index
            for index, box in enumerate(boxes)
            if box.label.split(".")[0] in ("div", "section", "td")
        )
        article = max(
            (index for index in wrappers if total_lengths[index] >= min_total_length),
            default=0,
        )

    label = boxes[article].label
    siblings = (
        index
        for index in boxes[boxes[article].parent].children
        if boxes[index].label == label
    )
    return _select_blocks_in_boxes(
        boxes, blocks, {article} if label in ("div", "td") else {article, *siblings}
    )
