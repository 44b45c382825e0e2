"""Toxicity scores from gradient-boosted trees over dense text features.

Features are rates over the whole text: words of a lexicon, the same after
undoing common disguises, such words near a second-person pronoun, capitals,
punctuation and disguised words.  The lexicon has listed insults and words
learned from the labelled texts.  Isotonic regression on labelled texts that
the trees have not seen turns their scores into probabilities.

Defined cases: a null or empty text has all features 0 and is scored like any
other; rows without a label are scored but not learned from; repeated rows get
equal scores.  Without labels of both kinds there is nothing to learn: each
row gets the score 0.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.classifiers import fit_calibration, hash_share, labelled_parts, measure_texts, raw_score, with_vector
from tripkit.llm.tables import read_corpus_table
from tripkit.sources.workspace import saved

#: Insults in English, German, French and Spanish.
INSULTS = (
    "arschloch asshole bastard bitch cabron clown connard crap cretin cretino degenerate disgusting dreck "
    "dumb dumbass filth fool freak garbage gilipollas idiot idiota idiote imbecil imbecile jerk loser maggot "
    "merde mierda moron parasite pathetic pendejo pig putain salaud scum shit stupid subhuman trash trottel "
    "ugly useless vermin weirdo wichser worthless"
).split()
#: Second-person pronouns of the same languages.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos usted ustedes ti tus".encode().split())
#: How far a pronoun may be from an insult, in words.
NEAR_WORDS = 5
#: The most labelled texts that the lexicon and the trees learn from.
MAX_LABELLED = 50_000
#: A learned word occurs in so many labelled texts at least, with such a share of toxic ones.
LEARNED_TEXTS, LEARNED_PRECISION = 8, 0.8
TREES, DEPTH = 20, 4

FEATURES = ("insult_rate", "insults", "disguised_insults", "near_person_rate", "capital_rate", "punctuation_rate", "disguise_rate", "length")

_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Digits and signs that stand for letters; other signs within a word are dropped.
_DISGUISES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ013457@$!", b"abcdefghijklmnopqrstuvwxyzoieastasi")
_SIGNS = b"\"#%&'()*+,-./:;<=>?[\\]^_`{|}~"
_DISGUISED = re.compile(rb"[A-Za-z\x80-\xff]+[0-9@$!*._-]+[A-Za-z\x80-\xff][^\s]*|[0-9@$]+[A-Za-z\x80-\xff]{2,}[^\s]*")
_SPACED = re.compile(rb"(?:(?<=\s)|^)(?:[A-Za-z][ .*_-]){3,}[A-Za-z](?=\s|$)")
_CAPITALS, _PUNCTUATION = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?.,;:*#%&$@|"


def text_measure(lexicon: frozenset[bytes]):
    """The function that finds ``FEATURES`` in a text."""

    def measure(text: str) -> list[float]:
        raw = text.encode("utf-8", "surrogatepass")
        words = raw.translate(_PLAIN).split()
        at = [i for i, w in enumerate(words) if w in lexicon]
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in at)
        odd = _DISGUISED.findall(raw)
        undone = [w.translate(_DISGUISES, _SIGNS) for w in odd]
        undone += [w.translate(_DISGUISES, _SIGNS + b" ") for w in _SPACED.findall(raw)]
        hidden = sum(w in lexicon or w.rstrip(b"i") in lexicon for w in undone)
        n, size = len(words) or 1, len(raw) or 1
        rate = lambda chars: (len(raw) - len(raw.translate(None, chars))) / size
        return [
            1000 * (len(at) + hidden) / n, float(len(at) + hidden), float(hidden), 1000 * near / n,
            rate(_CAPITALS), rate(_PUNCTUATION), len(undone) / n, float(len(words)),
        ]

    return measure


def learn_lexicon(labelled: DataFrame, text_col: str, label_col: str) -> list[str]:
    """Words that are mostly found in toxic texts; only ``MAX_LABELLED`` bounds their number."""
    words = F.array_distinct(F.split(F.lower(text_col), r"[^\p{L}]+"))
    counts = labelled.select(F.explode(words).alias("word"), label_col).groupBy("word").agg(
        F.count("*").alias("texts"), F.avg(label_col).alias("share")
    )
    found = counts.where((F.col("texts") >= LEARNED_TEXTS) & (F.col("share") >= LEARNED_PRECISION) & (F.length("word") > 2))
    return sorted(r.word for r in found.select("word").collect())


def score_toxicity(
    docs: DataFrame, labels: DataFrame, may_learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """(id, score, predicted) for each row of ``docs``.

    ``labels`` has the id and the label (0 or 1).  Only rows for which
    ``may_learn``, a condition on the id, holds are learned from.
    """
    usable = labels.where(may_learn & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        id_col, F.col(label_col).cast("double").alias("label")
    ).dropDuplicates([id_col])
    count = usable.count()
    usable = usable.where(hash_share(F.col(id_col), "sample") < MAX_LABELLED / max(count, 1))
    # The ids and labels of about ``MAX_LABELLED`` rows go to the texts, so no text is shuffled.
    texts = saved(docs.select(id_col, text_col).join(F.broadcast(usable), id_col), "toxicity-labelled")
    parts = labelled_parts(texts, id_col, "label", "calibration")
    if parts is None:
        return docs.select(id_col, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    is_learned, is_check = parts
    lexicon = frozenset(w.encode() for w in [*INSULTS, *learn_lexicon(texts.where(is_learned), text_col, "label")])
    measure = text_measure(lexicon)
    known = with_vector(measure_texts(texts, text_col, FEATURES, measure), FEATURES, "features")
    known = saved(known.select(id_col, "label", "features").repartition(8), "toxicity-features")
    trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, seed=1).fit(known.where(is_learned))
    calibration = fit_calibration(raw_score(trees, known.where(is_check), "raw"), "raw", "label")
    features = with_vector(measure_texts(docs.select(id_col, text_col), text_col, FEATURES, measure), FEATURES, "features")
    scored = calibration.transform(raw_score(trees, features, "raw"))
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("raw_calibrated")))
    return scored.select(id_col, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"), ~held_out
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
