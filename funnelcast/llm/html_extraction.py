"""Main-content extraction from web pages, using a conditional random field (CRF) over each page's DOM tree.

Every node has a binary hidden state: whether its subtree contains main text. Node features provide evidence
for that state, and edge potentials link it to the parent's state. An upward and a downward sum-product pass
compute exact marginals, and text nodes with a content probability above 0.5 are kept.

An element's tag and name tokens are features of that element only, scaled by the number of text nodes in its
subtree, and the edges propagate the result to its descendants. Other evidence can therefore override a name,
and the model can learn names that are not in any predefined list.

The weights are trained on labelled pages. Their Gaussian prior is centred on hand-picked heuristic weights,
so layouts that are missing from the training data are still handled reasonably.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    greatest,
    length,
    lit,
    octet_length,
    xxhash64,
)

from funnelcast.llm.batches import (
    slice_by_bytes,
    lengths_to_offsets,
    prepare_text_workers,
)
from funnelcast.llm.documents import hash_to_uniform
from funnelcast.llm.html_dom import (
    NUM_WORD_FEATURES,
    BoilerplateHint,
    ElementKind,
    SemanticMark,
    PageTrees,
    parse_pages,
)

# Prior weights of the text node and element features, as contributions to the log odds of being content.
TEXT_PRIORS = {
    "text": 3.0,
    "paragraph": 1.5,
    "headline": 4.0,
    "short": -1.0,
    "link_share": -5.0,
    "loose_among_paragraphs": -5.0,
    "before_headline": -2.0,
    "in_marked_content": 4.0,
    "beside_marked_content": -4.0,
    "beside_headline_scope": -4.0,
    "beside_densest_prose": -3.0,
}
ELEMENT_PRIORS = {
    "fork_in_prose": 1.0,
    "fork_elsewhere": -1.0,
    "link_list": -3.0,
    "furniture_tag": -14.0,
    "whole_name": -14.0,
    "partial_name": -10.0,
    "faint_name": -1.5,
    "faint_name_on_links": -8.0,
    "named_wrapper": 0.0,
}

# Log potentials indexed by [edge type, parent state, child state]. Edge type 0 is a child with siblings that
# also contain text; edge type 1 is a child that contains all of its parent's text.
LOG_ZERO = -1e9
EDGE_PRIORS = np.array(
    [[[0.0, LOG_ZERO], [0.0, 0.0]], [[0.0, LOG_ZERO], [LOG_ZERO, 0.0]]]
)

# An element is required if it contains a prose block this many times longer than any outside boilerplate-named elements.
NEEDED_RATIO = 4

# A headline's scope is its smallest ancestor whose prose is at least this fraction of the page's longest prose block.
SCOPE_SHARE = 0.1
SHORT_CHARS = 25
PARSE_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training on the driver, on at most ``max_pages`` labelled pages of up to ``max_page_bytes`` each."""

    max_pages: int = 300
    max_page_bytes: int = 200_000
    prior_strength: float = 2.0
    steps: int = 80
    learning_rate: float = 1.0


DEFAULT_TRAINING_SETTINGS = TrainingSettings()


def _find_content_wrappers(trees: PageTrees) -> np.ndarray:
    """Return a mask of elements whose contents suggest they wrap all or part of the article, despite their names."""

    def contains(mask: np.ndarray) -> np.ndarray:
        return trees.subtree_sums(mask) > 0

    node_prose = (trees.chars - trees.link_chars) * ~trees.inside(
        trees.mark == SemanticMark.FURNITURE
    )
    prose = trees.subtree_sums(node_prose)
    body_chars = _sum_direct_prose(
        trees, node_prose * (trees.kind != ElementKind.TITLE)
    )
    has_hint = trees.hint > BoilerplateHint.FAINT
    is_marked = np.isin(trees.mark, (SemanticMark.MAIN, SemanticMark.ARTICLE))
    wraps_page = contains(trees.kind == ElementKind.TITLE) & (
        2 * prose > trees.page_maxima(prose)
    )
    wraps_page |= (
        trees.subtree_sums(has_hint | (trees.mark > SemanticMark.NONE)) > 1
    ) & (prose == trees.page_maxima(prose))
    is_required = contains(
        body_chars
        > NEEDED_RATIO * trees.page_maxima(body_chars * ~trees.inside(has_hint))
    )
    is_heading = np.isin(trees.kind, (ElementKind.TITLE, ElementKind.HEADING))
    is_section = np.roll(is_heading, -1) & (
        2 * body_chars > trees.subtree_sums(trees.chars)
    )
    is_section &= body_chars >= SCOPE_SHARE * trees.page_maxima(body_chars)
    has_main_body = contains(is_marked) & contains(_is_page_max(trees, body_chars))
    return (
        wraps_page
        | ((trees.hint == BoilerplateHint.WHOLE) & is_required & contains(is_marked))
        | (
            (trees.hint < BoilerplateHint.WHOLE)
            & (is_required | is_marked | has_main_body | is_section | is_heading)
        )
    )


def _find_marked_content(trees: PageTrees, in_boilerplate: np.ndarray) -> np.ndarray:
    """Return a mask of nodes under each page's strongest content markup. Ties favour elements containing a title."""
    marks = np.where(
        in_boilerplate | (trees.mark > SemanticMark.ARTICLE),
        SemanticMark.NONE,
        trees.mark,
    )
    has_title = trees.subtree_sums(trees.kind == ElementKind.TITLE) > 0
    return (
        trees.inside(_is_page_max(trees, (2 * marks + has_title) * (marks > 0)))
        & ~in_boilerplate
    )


def _is_page_max(trees: PageTrees, scores: np.ndarray) -> np.ndarray:
    return (scores > 0) & (scores == trees.page_maxima(scores))


def _sum_direct_prose(trees: PageTrees, prose: np.ndarray) -> np.ndarray:
    """Sum the prose characters directly inside each element, including those in its child paragraphs and headings."""
    leaves = np.flatnonzero(prose)
    owner = trees.parent[leaves]
    owner = np.where(
        np.isin(trees.kind[owner], (ElementKind.CONTAINER, ElementKind.ITEM)),
        owner,
        trees.parent[owner],
    )
    return np.bincount(owner, prose[leaves], len(prose))


def _count_children_with_text(trees: PageTrees) -> np.ndarray:
    return np.bincount(
        trees.parent + 1, trees.subtree_sums(trees.chars) > 0, len(trees.parent) + 1
    )[1:]


def build_node_features(trees: PageTrees) -> np.ndarray:
    """Build the feature matrix: one row per node, with columns ordered as ``TEXT_PRIORS`` then ``ELEMENT_PRIORS``."""

    def outside(region: np.ndarray) -> np.ndarray:
        return trees.page_maxima(region) & ~region

    is_text = trees.chars > 0
    is_wrapper = _find_content_wrappers(trees)
    hint = trees.hint * ~is_wrapper
    text_counts = trees.subtree_sums(trees.chars > 0)
    # Exclude likely boilerplate when locating page landmarks such as the headline.
    in_boilerplate = trees.inside(
        (trees.mark == SemanticMark.FURNITURE) | (hint > BoilerplateHint.FAINT)
    )
    in_marked = _find_marked_content(trees, in_boilerplate)
    prose = (trees.chars - trees.link_chars) * ~in_boilerplate
    title_chars = prose * (trees.kind == ElementKind.TITLE)
    is_headline = _is_page_max(
        trees, title_chars * ~outside(in_marked & (title_chars > 0))
    )

    body_chars = prose * ~is_headline * ~outside(in_marked)
    min_scope_chars = np.maximum(
        1, SCOPE_SHARE * trees.page_maxima(_sum_direct_prose(trees, body_chars))
    )
    is_scope = (trees.subtree_sums(is_headline) > 0) & (
        trees.subtree_sums(body_chars) >= min_scope_chars
    )
    outside_scope = outside(
        trees.inside(_is_page_max(trees, (trees.depth + 1) * is_scope))
    )
    direct_prose = _sum_direct_prose(trees, body_chars * ~outside_scope)
    # Credit prose split across siblings to their parent, which wins once the discounted sum exceeds the largest sibling.
    child_prose = np.bincount(trees.parent + 1, direct_prose, len(direct_prose) + 1)[1:]
    is_densest = _is_page_max(trees, direct_prose + child_prose * 0.75)
    contains_densest = trees.subtree_sums(is_densest) > 0
    in_densest = trees.inside(is_densest)
    is_branch = _count_children_with_text(trees) > 1

    paragraph_chars = trees.subtree_sums(
        body_chars * (trees.kind == ElementKind.PARAGRAPH)
    )
    uses_paragraphs = 2 * trees.page_maxima(paragraph_chars) > trees.page_maxima(
        trees.subtree_sums(body_chars)
    )
    link_density = trees.subtree_sums(trees.link_chars) / np.maximum(
        1, trees.subtree_sums(trees.chars)
    )
    text_features = {
        "text": True,
        "paragraph": trees.kind == ElementKind.PARAGRAPH,
        "headline": is_headline,
        "short": trees.chars < SHORT_CHARS,
        "link_share": link_density,
        "loose_among_paragraphs": (trees.kind == ElementKind.CONTAINER)
        & uses_paragraphs,
        "before_headline": np.arange(len(is_headline))
        < trees.page_maxima(is_headline * np.arange(len(is_headline))),
        "in_marked_content": in_marked,
        "beside_marked_content": outside(in_marked),
        "beside_headline_scope": outside_scope,
        "beside_densest_prose": outside(in_densest) & ~is_headline,
    }
    element_features = {
        "fork_in_prose": is_branch & (contains_densest | in_densest | in_marked),
        "fork_elsewhere": is_branch & ~(contains_densest | in_densest | in_marked),
        "link_list": is_branch & (link_density > 0.5) & ~contains_densest,
        "furniture_tag": text_counts * (trees.mark == SemanticMark.FURNITURE),
        "whole_name": text_counts * (hint >= BoilerplateHint.WHOLE),
        "partial_name": text_counts * (hint == BoilerplateHint.PARTIAL),
        "faint_name": text_counts * (hint == BoilerplateHint.FAINT),
        "faint_name_on_links": text_counts
        * (hint == BoilerplateHint.FAINT)
        * (link_density > 0.5),
        "named_wrapper": text_counts
        * (is_wrapper & (trees.hint > BoilerplateHint.FAINT)),
    }
    columns = [text_features[name] * is_text for name in TEXT_PRIORS]
    return np.column_stack(
        columns + [element_features[name] * ~is_text for name in ELEMENT_PRIORS]
    )


class _Field(NamedTuple):
    """CRF inputs for a batch of trees. ``sort`` is the edge type, and ``levels`` groups nodes by depth, roots first."""

    features: np.ndarray
    words: np.ndarray
    word_values: np.ndarray
    parent: np.ndarray
    sort: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, trees: PageTrees) -> "_Field":
        # Detach elements without text, since they provide no evidence about their parents.
        has_text = trees.subtree_sums(trees.chars) > 0
        parent = np.where(has_text, trees.parent, -1)
        depth = trees.depth * has_text
        levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        word_values = trees.subtree_sums(trees.chars > 0)[trees.words[:, 0]]
        edge_type = (_count_children_with_text(trees)[parent] == 1).astype(np.intp)
        return cls(
            build_node_features(trees),
            trees.words,
            word_values,
            parent,
            edge_type,
            levels,
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def sum_product(
    evidence: np.ndarray,
    potentials: np.ndarray,
    parent: np.ndarray,
    levels: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's marginal probability of state 1, and its conditional probability given each parent state.

    ``evidence`` holds each node's unary log odds. ``potentials[node, a, b]`` is the log potential of the node
    being in state b when its parent is in state a.
    """
    subtree_log_odds = evidence.copy()
    for nodes in reversed(levels[1:]):
        message = np.logaddexp(
            potentials[nodes, :, 0],
            potentials[nodes, :, 1] + subtree_log_odds[nodes, None],
        )
        np.add.at(subtree_log_odds, parent[nodes], message[:, 1] - message[:, 0])
    conditionals = _sigmoid(
        potentials[:, :, 1] - potentials[:, :, 0] + subtree_log_odds[:, None]
    )
    marginals = _sigmoid(subtree_log_odds)
    for nodes in levels[1:]:
        parent_prob = marginals[parent[nodes]]
        marginals[nodes] = (1 - parent_prob) * conditionals[
            nodes, 0
        ] + parent_prob * conditionals[nodes, 1]
    return marginals, conditionals


def _expected_feature_counts(
    field: _Field, marginals: np.ndarray, conditionals: np.ndarray
) -> np.ndarray:
    """Return the expected count of each feature, in the order of ``ContentModel.weights``."""
    has_parent = field.parent >= 0
    parent_prob = marginals[field.parent[has_parent]]
    child_prob = conditionals[has_parent]
    joint = np.column_stack([1 - parent_prob, parent_prob])[:, :, None] * np.stack(
        [1 - child_prob, child_prob], axis=2
    )
    edge_counts = np.eye(2)[field.sort[has_parent]].T @ joint.reshape(-1, 4)
    word_counts = np.bincount(
        field.words[:, 1],
        marginals[field.words[:, 0]] * field.word_values,
        NUM_WORD_FEATURES,
    )
    return np.concatenate(
        [marginals @ field.features, edge_counts.ravel(), word_counts]
    )


@dataclass(frozen=True, eq=False)
class ContentModel:
    """CRF parameters as one vector: node feature weights, edge log potentials, then name token weights."""

    weights: np.ndarray

    def infer(self, field: _Field) -> tuple[np.ndarray, np.ndarray]:
        """Run ``sum_product`` with this model's weights."""
        node_weights, edge_weights, word_weights = np.split(
            self.weights, [field.features.shape[1], -NUM_WORD_FEATURES]
        )
        potentials = edge_weights.reshape(EDGE_PRIORS.shape)[field.sort]
        name_scores = np.bincount(
            field.words[:, 0],
            word_weights[field.words[:, 1]] * field.word_values,
            len(field.parent),
        )
        return sum_product(
            field.features @ node_weights + name_scores,
            potentials,
            field.parent,
            field.levels,
        )

    def is_content(self, trees: PageTrees) -> np.ndarray:
        """Return a mask of nodes whose probability of containing main text exceeds 0.5."""
        return self.infer(_Field.of(trees))[0] > 0.5


PRIOR_MODEL = ContentModel(
    np.concatenate(
        [
            [*TEXT_PRIORS.values(), *ELEMENT_PRIORS.values()],
            EDGE_PRIORS.ravel(),
            np.zeros(NUM_WORD_FEATURES),
        ]
    )
)


def _align_labels(trees: PageTrees, main_texts: Sequence[str]) -> np.ndarray:
    """Label nodes by aligning text nodes with the labelled blocks in order, since an advert may repeat an article line."""
    leaves = np.flatnonzero(trees.chars)
    is_main = np.zeros(len(trees.chars), bool)
    offsets = lengths_to_offsets(
        np.bincount(trees.page[leaves], minlength=len(main_texts))
    )
    for (start, stop), main_text in zip(pairwise(offsets), main_texts):
        blocks = [" ".join(line.split()) for line in main_text.split("\n")]
        for match_start, _, size in SequenceMatcher(
            None, trees.texts[start:stop], blocks
        ).get_matching_blocks():
            is_main[leaves[start + match_start : start + match_start + size]] = True
    return (trees.subtree_sums(is_main) > 0).astype(float)


def fit_content_model(
    labelled_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS
) -> ContentModel:
    """Fit the model by MAP estimation on pages with ``html`` and ``main_text`` (one block per line).

    Each page is augmented with two variants so that the model also learns from structure: one without semantic
    markup and names, and one that additionally treats bare text as paragraphs. Rows with a null in either
    column are skipped. If no usable rows remain, the prior model is returned.
    """
    size_bytes = greatest(octet_length("html"), octet_length("main_text"))
    valid_df = (
        labelled_df.select("html", "main_text")
        .dropna()
        .filter(size_bytes <= settings.max_page_bytes)
    )
    sample = (
        valid_df.orderBy(xxhash64("html", "main_text"))
        .limit(settings.max_pages)
        .collect()
    )
    return _fit_local_model(*zip(*sample), settings) if sample else PRIOR_MODEL


def _fit_local_model(
    pages: Sequence[str], main_texts: Sequence[str], settings: TrainingSettings
) -> ContentModel:
    trees = parse_pages(pages)
    labels = _align_labels(trees, main_texts)
    unmarked = replace(
        trees,
        mark=np.zeros_like(trees.mark),
        hint=np.zeros_like(trees.hint),
        words=trees.words[:0],
    )
    is_bare_text = (trees.chars > 0) & (trees.kind == ElementKind.CONTAINER)
    all_paragraphs = replace(
        unmarked, kind=np.where(is_bare_text, ElementKind.PARAGRAPH, trees.kind)
    )
    fields = [_Field.of(variant) for variant in (trees, unmarked, all_paragraphs)]
    observed = sum(
        _expected_feature_counts(field, labels, np.column_stack([labels, labels]))
        for field in fields
    )
    model, squared_grad_sum = PRIOR_MODEL, np.ones_like(observed)
    for _ in range(settings.steps):
        expected = sum(
            _expected_feature_counts(field, *model.infer(field)) for field in fields
        )
        gradient = (
            observed
            - expected
            - settings.prior_strength * (model.weights - PRIOR_MODEL.weights)
        )
        squared_grad_sum += gradient**2
        model = ContentModel(
            model.weights
            + settings.learning_rate * gradient / np.sqrt(squared_grad_sum)
        )
    return model


def _extract_selected_text(
    spark: SparkSession, select_nodes: Callable[[PageTrees], np.ndarray], separator: str
) -> Column:
    """Return a column that parses ``html`` and concatenates the selected text nodes in document order."""
    prepare_text_workers(spark)

    @arrow_udf("string")
    def extract_page_text(pages: pa.Array) -> pa.Array:
        results = []
        for batch in slice_by_bytes(pages, PARSE_BATCH_BYTES):
            trees = parse_pages(
                html.decode(errors="replace") for html in batch.to_pylist()
            )
            selected = select_nodes(trees) & (trees.chars > 0)
            texts = list(compress(trees.texts, selected[trees.chars > 0]))
            offsets = lengths_to_offsets(
                np.bincount(trees.page[selected], minlength=len(batch))
            )
            results += [
                separator.join(texts[start:stop]) for start, stop in pairwise(offsets)
            ]
        return pa.array(results, pa.string())

    return extract_page_text(coalesce("html", lit("")).cast("binary"))


def derive_labels_from_markup(
    pages_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS
) -> DataFrame:
    """Derive weak labels from a bounded sample of pages, keeping those whose semantic markup identifies the content.

    Boilerplate name hints are ignored here, so these labels can correct the model's weights for names.
    """
    fraction = 4 * settings.max_pages / max(1, pages_df.count())
    sample_df = pages_df.filter(hash_to_uniform("page_id") < fraction).filter(
        octet_length("html") <= settings.max_page_bytes
    )

    def select_marked_nodes(trees: PageTrees) -> np.ndarray:
        return _find_marked_content(
            trees, trees.inside(trees.mark == SemanticMark.FURNITURE)
        )

    main_text = _extract_selected_text(pages_df.sparkSession, select_marked_nodes, "\n")
    return (
        sample_df.select("html")
        .distinct()
        .withColumn("main_text", main_text)
        .filter("main_text != ''")
    )


def extract_main_text(pages_df: DataFrame, model: ContentModel) -> DataFrame:
    """Replace ``html`` with the extracted ``text`` and its length ``n_chars``, overwriting columns with those names.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space. Pages
    of any size and depth are parsed in full, and malformed markup is repaired. Null, empty and boilerplate-only
    pages produce an empty string, and text nodes with a marginal of exactly 0.5 are excluded. Invalid UTF-8 is
    decoded as U+FFFD. All rows are preserved, including duplicates. No shuffle is needed, and empty input
    produces empty output.
    """
    text = _extract_selected_text(pages_df.sparkSession, model.is_content, " ")
    return (
        pages_df.withColumn("text", text)
        .withColumn("n_chars", length("text").cast("long"))
        .drop("html")
    )
