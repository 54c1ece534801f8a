"""Main-text extraction as a maximum-scoring subsequence (Pasternack and Roth, 2009).

A page is a sequence of words, which have positive scores, and tags, which have negative scores. An article is a long
run of words with few tags, so a linear maximum-subarray scan finds it. Token weights are learned from labelled pages:
a word's score is its feature's content rate (the fraction of such tokens labelled as content), and a tag's penalty is
proportional to its feature's non-content rate. Boilerplate hints are part of a token's feature, so the same rates
decide whether an advert or link box inside the region belongs to the text.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import limit_arrow_batch_size, make_text_udf
from macrotide.llm.columns import bounded_sample
from macrotide.llm.markup import Page, Token, ContentView

# Penalty for a tag that is never content, relative to a word that is always content. The ratio is from the paper.
_TAG_COST = 3.25

# Prior content rate of each token kind, by zone: inside and outside a landmark, then inside and outside the densest
# container of a page without landmarks. The last four zones are suspected boilerplate and explicitly marked
# boilerplate ("furniture"), each inside and outside the content root (the landmark or densest container).
_TOKEN_ZONES = (
    "landmark",
    "off landmark",
    "dense",
    "off dense",
    "suspect",
    "off suspect",
    "furniture",
    "off furniture",
)
_PRIOR_CONTENT_RATES = {
    "title": (0.99, 0.9, 0.99, 0.9, 0.99, 0.3, 0.3, 0.01),
    "heading": (0.99, 0.02, 0.9, 0.2, 0.6, 0.01, 0.02, 0.001),
    "paragraph": (0.99, 0.02, 0.99, 0.1, 0.9, 0.01, 0.02, 0.001),
    "item": (0.99, 0.01, 0.8, 0.05, 0.6, 0.01, 0.01, 0.001),
    "box": (0.99, 0.01, 0.7, 0.05, 0.3, 0.01, 0.01, 0.001),
    "link": (0.9, 0.01, 0.2, 0.01, 0.05, 0.001, 0.001, 0.001),
    "<title>": (0.99, 0.9, 0.99, 0.9, 0.99, 0.9, 0.99, 0.9),
    "<heading>": (0.99, 0.1, 0.95, 0.3, 0.95, 0.3, 0.95, 0.3),
    "<paragraph>": (0.99, 0.1, 0.99, 0.3, 0.99, 0.3, 0.99, 0.3),
    "<item>": (0.99, 0.01, 0.9, 0.05, 0.9, 0.3, 0.9, 0.3),
    "<box>": (0.99, 0.3, 0.7, 0.3, 0.95, 0.3, 0.95, 0.3),
    "<link>": (0.99, 0.01, 0.7, 0.01, 0.9, 0.01, 0.9, 0.01),
    "<inline>": (0.99, 0.5, 0.99, 0.5, 0.99, 0.5, 0.99, 0.5),
}
# Word scores are always positive, so a long enough user comment would outweigh the tags before it. Blocks with a content
# rate below this threshold may therefore appear inside the text, but cannot start or end it.
_MIN_EDGE_CONTENT_RATE = 0.03
# Weight of the prior, as a pseudo-count of labelled tokens.
_PRIOR_TOKENS = 200

Feature = tuple[str, str]
"""A token's zone and kind."""


@dataclass(frozen=True)
class ExtractionModel:
    """Per-feature training counts: the total number of labelled tokens and the number labelled as content."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def weights(self) -> dict[Feature, float]:
        """Return the score of a single word or tag for each feature. Words are always positive and tags negative."""
        weights = {}
        for kind, priors in _PRIOR_CONTENT_RATES.items():
            for zone, prior in zip(_TOKEN_ZONES, priors, strict=True):
                n_total, n_content = self.counts.get((zone, kind), (0, 0))
                content_rate = (n_content + _PRIOR_TOKENS * prior) / (
                    n_total + _PRIOR_TOKENS
                )
                weights[zone, kind] = (
                    -_TAG_COST * (1 - content_rate) if _is_tag(kind) else content_rate
                )
        return weights


def train_extraction_model(
    pages: DataFrame, gold: str | None = None, max_pages: int = 2000
) -> ExtractionModel:
    """Train on the pages of at most ``max_pages`` URLs, sampled by URL hash.

    ``gold`` names a column with the ground-truth main text, one block per line. A page without gold text is labelled
    from its ``article`` or ``main`` element, or skipped if it has neither. Every labelled page is also counted with
    those elements ignored, which provides the weights for pages that lack them. Boilerplate inside the content root
    can only be labelled from gold text. Empty input leaves the prior weights unchanged.
    """
    limit_arrow_batch_size(pages.sparkSession)
    gold_text = (F.col(gold) if gold else F.lit(None)).cast("string").alias("gold")
    sample = bounded_sample(pages.filter("url is not null"), max_pages, "url").select(
        "html", gold_text
    )
    partial_counts = sample.mapInArrow(
        _count_features, "place string, kind string, seen long, content long"
    )
    totals = partial_counts.groupBy("place", "kind").sum("seen", "content").collect()
    return ExtractionModel(
        {
            (zone, kind): (n_total, n_content)
            for zone, kind, n_total, n_content in totals
        }
    )


def extract_text(pages: DataFrame, model: ExtractionModel) -> DataFrame:
    """Add ``text``, the main text of the full ``html``, or an empty string if the HTML is null or has no main text.

    Character references are decoded, whitespace within a block is collapsed, and the trimmed blocks are joined with
    newlines. ``br`` ends a block. Malformed or truncated markup is parsed on a best-effort basis. Empty input gives
    empty output. Time and memory are linear in page length, at about half a kilobyte per tag.
    """
    weights = model.weights()

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, weights) for html in htmls.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", make_text_udf(lambda: extract, "string")("html"))


def extract_main_text(html: str, weights: Mapping[Feature, float]) -> str:
    """Return the full blocks that overlap the page's highest-scoring region, excluding text scored as boilerplate."""
    page = Page(html)
    view = page.around_landmark() or page.around_densest()
    units = _token_unit_counts(page.tokens, view)
    scores = [
        weights[zone, token.kind] * n
        for zone, token, n in zip(view.places, page.tokens, units, strict=True)
    ]
    start, stop = find_max_subarray(scores)

    margins = Counter()
    for boilerplate, token, score in zip(
        view.furniture, page.tokens, scores, strict=True
    ):
        if boilerplate and token.words:
            margins[boilerplate] += score - token.words / 2
    masked = [
        (
            token._replace(text="", words=0)
            if token.words and margins[boilerplate] < 0
            else token
        )
        for boilerplate, token in zip(view.furniture, page.tokens, strict=True)
    ]

    def is_likely_content(first: int, last: int) -> bool:
        return any(
            masked[i].words and scores[i] > _MIN_EDGE_CONTENT_RATE * units[i]
            for i in range(first, last + 1)
        )

    blocks = [
        block for block in _iter_blocks(masked) if block[0] < stop and block[1] >= start
    ]
    content_indices = [
        i for i, (first, last, _) in enumerate(blocks) if is_likely_content(first, last)
    ]
    return (
        "\n".join(
            text for _, _, text in blocks[content_indices[0] : content_indices[-1] + 1]
        )
        if content_indices
        else ""
    )


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray (Kadane's algorithm), or an empty range if no sum is positive."""
    best_total, best_bounds = 0.0, (0, 0)
    total, start = 0.0, 0
    for position, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, position
        total += score
        if total > best_total:
            best_total = total
            best_bounds = (start, position + 1)
    return best_bounds


def _is_tag(kind: str) -> bool:
    return kind.startswith("<")


def _token_unit_counts(tokens: Sequence[Token], view: ContentView) -> list[int]:
    """Return each text token's word count, and 1 per tag. Tags nested in boilerplate count 0 to avoid splitting an article."""
    return [
        (
            int(boilerplate in (None, token.element))
            if _is_tag(token.kind)
            else token.words
        )
        for token, boilerplate in zip(tokens, view.furniture, strict=True)
    ]


def _iter_blocks(tokens: Sequence[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield the first token index, last token index and text of each non-empty block."""
    breaks = [position for position, token in enumerate(tokens) if token.text == "\n"]
    for prev_break, next_break in zip(
        [-1, *breaks], [*breaks, len(tokens)], strict=True
    ):
        if text := "".join(
            [token.text for token in tokens[prev_break + 1 : next_break]]
        ).strip():
            yield prev_break + 1, next_break - 1, (
                " ".join(text.split()) if "  " in text else text
            )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total_counts = Counter()
    content_counts = Counter()
    for batch in batches:
        for html, gold in zip(
            batch["html"].to_pylist(), batch["gold"].to_pylist(), strict=True
        ):
            page = Page(html or "")
            landmark = page.around_landmark()
            if gold is None and not landmark:
                continue
            labels = (
                _labels_from_landmark(landmark)
                if gold is None
                else _labels_from_gold(page.tokens, gold)
            )
            for view in filter(None, (page.around_densest(), landmark)):
                units = _token_unit_counts(page.tokens, view)
                for zone, token, n, label in zip(
                    view.places, page.tokens, units, labels, strict=True
                ):
                    if label is not None:
                        total_counts[zone, token.kind] += n
                        content_counts[zone, token.kind] += n * label
    rows = [
        {
            "place": key[0],
            "kind": key[1],
            "seen": total_counts[key],
            "content": content_counts[key],
        }
        for key in total_counts
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _labels_from_landmark(landmark: ContentView) -> list[bool | None]:
    """Label tokens inside the landmark as content, leaving any boilerplate inside it unlabelled (``None``)."""
    return [
        None if zone in ("suspect", "furniture") else zone == "landmark"
        for zone in landmark.places
    ]


def _labels_from_gold(tokens: Sequence[Token], gold: str) -> list[bool]:
    """Label as content the words of blocks found in the gold text, and all tags from the first such block to the last."""
    gold_lines = {" ".join(line.split()) for line in gold.splitlines()}
    matched = [
        i
        for first, last, text in _iter_blocks(tokens)
        if text in gold_lines
        for i in range(first, last + 1)
    ]
    word_positions = set(matched)
    tag_positions = range(matched[0], matched[-1] + 1) if matched else ()
    return [
        position in (tag_positions if _is_tag(token.kind) else word_positions)
        for position, token in enumerate(tokens)
    ]
