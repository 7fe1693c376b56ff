"""Toxicity scoring with a weighted lexicon that can be extended from labelled documents.

The weights of matched terms are summed, normalized by text length and mapped to the range 0 to 1
by the logistic function. Each score depends only on its text, so scoring requires no shuffle.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.expressions import or_empty
from meterlake.llm.frames import wrap_row_in_struct, checkpoint_and_release
from meterlake.llm.lexicon import STEM_WILDCARD, find_terms


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, where a weight is the log-odds added by one match in a very short text.

    Attributes:
        weights: the weight of each word, phrase, or stem ending in ``*``.
        exceptions: harmless phrases within which matches are ignored.
        bias: the log-odds of a text with no matches.
        length_scale: match counts are divided by sqrt(1 + words / ``length_scale``), which tracks
            how the standard deviation of incidental matches grows with text length.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0
    length_scale: int = 100


# English insults, split into nearly unambiguous terms and terms that also have harmless meanings.
_PLAIN_INSULTS = (
    "asshole*",
    "bastard",
    "bastards",
    "bitch",
    "bitches",
    "cretin",
    "cretins",
    "dimwit*",
    "dumbass*",
    "fuck you",
    "go to hell",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "moron*",
    "piece of shit",
    "scumbag*",
)
_HARSH_WORDS = (
    "clown",
    "disgusting",
    "dumb",
    "fool",
    "freak",
    "garbage",
    "jerk",
    "loser",
    "losers",
    "pathetic",
    "scum",
    "shut up",
    "stupid",
    "trash",
    "ugly",
    "vermin",
    "worthless",
)
_HARMLESS_PHRASES = (
    "bastard file",
    "circus clown",
    "clown fish",
    "dumb terminal",
    "fool proof",
    "freak accident",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "ugly duckling",
)
ENGLISH_LEXICON = Lexicon(
    dict.fromkeys(_PLAIN_INSULTS, 6.0) | dict.fromkeys(_HARSH_WORDS, 3.0),
    _HARMLESS_PHRASES,
)


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for lexicon training.

    Attributes:
        max_labelled: the maximum number of labelled documents to train on, sampled by id hash.
        max_terms: the maximum number of terms to add.
        stem_lengths: the prefix lengths used to generate candidate stems.
        min_ratio: the minimum toxic-to-clean likelihood ratio for a new term.
        sparsity: the L1 penalty, which keeps the weights of uninformative new terms at zero.
        stiffness: the L2 penalty on deviation from the initial weights.
    """

    max_labelled: int = 40_000
    max_terms: int = 5_000
    stem_lengths: Sequence[int] = (4, 5, 6, 7)
    min_ratio: float = 8.0
    sparsity: float = 0.05
    stiffness: float = 0.02


def score_documents(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``score`` and matched ``terms``.

    Null or empty text is scored as having no matches. Only the text column is read, so other
    columns may have any name or be null, and duplicate rows get the same score.
    """
    terms = list(lexicon.weights)
    weights = [float(w) for w in lexicon.weights.values()]
    term_array = _array_literal(terms, "string")
    weight_array = _array_literal(weights, "double")
    matches = wrap_row_in_struct(
        docs, found=find_terms("text", terms, lexicon.exceptions)
    )

    def add_weighted_hit(acc: Column, hit: Column) -> Column:
        return acc + weight_array[hit["term"]] * hit["count"]

    log_odds = lexicon.bias + F.aggregate(
        "found.hits", F.lit(0.0), add_weighted_hit
    ) / _length_factor(lexicon)
    return matches.select(
        "row",
        (1 / (1 + F.exp(-log_odds))).alias("score"),
        F.transform("found.hits", lambda hit: term_array[hit["term"]]).alias("terms"),
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return (
        score_documents(docs, lexicon)
        .filter(F.col("score") < threshold)
        .select("row.*")
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH_LEXICON,
    settings: TrainingSettings = TrainingSettings(),
) -> Lexicon:
    """Extend and reweight a lexicon using ``labels`` (doc_id, and toxic as 0 or 1).

    Words and stems that are much more likely in toxic documents are added as terms, and a logistic
    regression with non-negative weights is fitted to the match counts. Labels containing nulls are
    ignored, and the maximum label is used for duplicate ids. Returns ``base_lexicon`` if either
    class is missing.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(settings.max_labelled)
    )
    # Deduplicate so that copies of one text do not make its rare words appear discriminative.
    examples = checkpoint_and_release(
        docs.select("doc_id", or_empty("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    toxic_count, clean_count = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not toxic_count or not clean_count:
        return base_lexicon
    prior = (
        dict.fromkeys(
            _select_discriminative_terms(examples, toxic_count / clean_count, settings),
            0.0,
        )
        | base_lexicon.weights
    )
    matches = examples.withColumns(
        {
            "order": F.xxhash64("text"),
            "found": find_terms("text", list(prior), base_lexicon.exceptions),
        }
    )
    features = matches.select(
        "order", "toxic", "found.hits", _length_factor(base_lexicon).alias("factor")
    )
    training_table = features.toArrow().sort_by(
        [("order", "ascending"), ("toxic", "ascending")]
    )
    *weights, bias = _fit_logistic_regression(
        training_table, np.array([*prior.values(), base_lexicon.bias]), settings
    ).tolist()
    learned_weights = {
        term: weight for term, weight in zip(prior, weights, strict=True) if weight > 0
    }
    return replace(base_lexicon, weights=learned_weights, bias=bias)


def _select_discriminative_terms(
    examples: DataFrame, prior_odds: float, settings: TrainingSettings
) -> list[str]:
    """Return the most discriminative words and stems that occur in at least two toxic texts.

    A stem must be a prefix at which different toxic words diverge. A prefix of only one insult,
    such as "path" in "pathetic", would double-count it and cause false positives on harmless words.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), 0)
    )
    stack_exprs = [F.col("word"), F.lit("")]
    for length in settings.stem_lengths:
        stem = F.concat(F.substring("word", 1, length), F.lit(STEM_WILDCARD))
        next_prefix = (
            F.substring("word", 1, length + 1)
            if length + 1 in settings.stem_lengths
            else "word"
        )
        stack_exprs += [F.when(F.length("word") >= length, stem), next_prefix]
    branch_hash = F.when(F.isnotnull("toxic_text"), F.xxhash64("longer"))
    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    likelihood_ratio = toxic_count / (clean_count + 0.5) / prior_odds
    top_terms = (
        examples.select(
            F.when(F.col("toxic"), F.xxhash64("text")).alias("toxic_text"), "text"
        )
        .select("toxic_text", F.explode(words).alias("word"))
        .select(
            "toxic_text",
            F.stack(F.lit(len(stack_exprs) // 2), *stack_exprs).alias("term", "longer"),
        )
        .dropna(subset="term")
        .groupBy("term")
        .agg(
            F.count("toxic_text").alias("in_toxic"),
            F.count_if(F.isnull("toxic_text")).alias("in_clean"),
            (F.min("toxic_text") != F.max("toxic_text")).alias("in_several"),
            (F.min(branch_hash) != F.max(branch_hash)).alias("branches"),
        )
        .filter(F.col("branches") | ~F.col("term").endswith(STEM_WILDCARD))
        .filter(F.col("in_several") & (likelihood_ratio >= settings.min_ratio))
        .orderBy(F.desc(toxic_count * F.log(likelihood_ratio)), "term")
        .limit(settings.max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _fit_logistic_regression(
    examples: pa.Table,
    prior: np.ndarray,
    settings: TrainingSettings,
    num_iterations: int = 1500,
) -> np.ndarray:
    """Fit by accelerated projected gradient descent and return the weights followed by the bias."""
    hits = examples["hits"].combine_chunks()
    labels = examples["toxic"].to_numpy()
    example_indices = np.arange(len(examples))
    row_indices = hits.value_parent_indices().to_numpy()
    term_indices, counts = (field.to_numpy() for field in hits.flatten().flatten())
    values = np.concatenate(
        [
            counts / examples["factor"].to_numpy()[row_indices],
            np.ones(len(example_indices)),
        ]
    )
    term_indices = np.concatenate(
        [term_indices, np.full(len(example_indices), len(prior) - 1)]
    )
    row_indices = np.concatenate([row_indices, example_indices])

    def weighted_sum_by_term(row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(term_indices, values * row_weights[row_indices], len(prior))

    # Row sums of an upper bound on the Hessian give per-weight step sizes that cannot overshoot.
    step_sizes = 1 / (
        weighted_sum_by_term(np.bincount(row_indices, values)) / 4 + settings.stiffness
    )
    lower_bounds = np.append(np.zeros(len(prior) - 1), -np.inf)
    l1_penalty = settings.sparsity * (prior == 0)
    weights = lookahead = prior
    for iteration in range(num_iterations):
        scores = (
            1 + np.tanh(np.bincount(row_indices, values * lookahead[term_indices]) / 2)
        ) / 2
        gradient = (
            weighted_sum_by_term(scores - labels)
            + settings.stiffness * (lookahead - prior)
            + l1_penalty
        )
        new_weights = np.maximum(lookahead - step_sizes * gradient, lower_bounds)
        weights, lookahead = new_weights, new_weights + (
            new_weights - weights
        ) * iteration / (iteration + 3)
    return weights


def _length_factor(lexicon: Lexicon) -> Column:
    return F.sqrt(1 + F.col("found.n_words") / lexicon.length_scale)


def _array_literal(values: list, element_type: str) -> Column:
    """Build a large array from one literal; ``lit`` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
