"""Sentiment scorers that label masked post texts.

A scorer takes a DataFrame with a masked text column and adds
``p_negative, p_neutral, p_positive`` (a softmax over three class scores, in
the order Negative, Neutral, Positive) and ``label`` (the most probable class,
the earlier class on ties).  Three kinds are offered:

* :class:`LexiconScorer`: the word-list stand-in, in native expressions;
* :class:`TrainedScorer`: a Spark ML pipeline trained on the human labels
  (:func:`fit_text_classifier`), saved to and loaded from a folder, and applied
  on the JVM side;
* :class:`BatchUDFScorer`: any Python model behind an iterator pandas UDF.  The
  model is loaded once per Python worker and scores Arrow batches, never one
  text at a time.  Use it for a pretrained network exported to ONNX.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.numbers import LABELS, argmax_label, softmax3
from tickerpulse.scoring import lexicon

class LexiconScorer:
    """The word-list stand-in scorer."""

    def score(self, df: DataFrame, text_col: str = "masked_text") -> DataFrame:
        return lexicon.score_texts(df, text_col)


def _with_probabilities(df: DataFrame, probs: str) -> DataFrame:
    return (df.withColumn("p_negative", F.col(probs)[0])
            .withColumn("p_neutral", F.col(probs)[1])
            .withColumn("p_positive", F.col(probs)[2])
            .withColumn("label", argmax_label(F.col("p_negative"), F.col("p_neutral"), F.col("p_positive")))
            .drop(probs))


# --- a classifier trained with Spark ML --------------------------------------

def _label_index(col):
    return (F.when(col == LABELS[0], F.lit(0.0)).when(col == LABELS[1], F.lit(1.0))
            .when(col == LABELS[2], F.lit(2.0)))


def _text_features(df: DataFrame, text_col: str) -> DataFrame:
    """Word-list counts of the masked text, as two extra numeric features."""
    neg, _, pos = lexicon.lexicon_logits(F.col(text_col))
    return df.withColumn("_lex_neg", neg).withColumn("_lex_pos", pos).withColumn("_text", F.lower(F.col(text_col)))


def text_classifier_pipeline(hashed_features: int = 0, reg: float = 0.0, max_iter: int = 100):
    """A multinomial logistic regression over the two word-list counts of the
    masked text, optionally with hashed word counts.

    On the human labels, the word counts alone generalise best: hashed words
    add thousands of weights that a few thousand labels cannot pin down, and
    held-out accuracy drops.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler

    stages = []
    inputs = ["_lex_neg", "_lex_pos"]
    if hashed_features:
        stages.append(RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[a-z]+", gaps=False))
        stages.append(HashingTF(inputCol="_words", outputCol="_tf", numFeatures=hashed_features))
        inputs.append("_tf")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="_features"))
    stages.append(LogisticRegression(featuresCol="_features", labelCol="_target", family="multinomial",
                                     regParam=reg, maxIter=max_iter, probabilityCol="_probability",
                                     predictionCol="_prediction", rawPredictionCol="_raw"))
    return Pipeline(stages=stages)


def fit_text_classifier(examples: DataFrame, text_col: str = "masked_text", target_col: str = "label"):
    """Train the classifier on (masked text, target label) rows; returns a PipelineModel."""
    train = _text_features(examples, text_col).withColumn("_target", _label_index(F.col(target_col)))
    train = train.where(F.col("_target").isNotNull())
    return text_classifier_pipeline().fit(train)


class TrainedScorer:
    """Applies a trained Spark ML text classifier on the JVM side."""

    def __init__(self, model=None, path: str | None = None):
        if model is None:
            from pyspark.ml import PipelineModel
            model = PipelineModel.load(path)
        self.model = model

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)

    def score(self, df: DataFrame, text_col: str = "masked_text") -> DataFrame:
        from pyspark.ml.functions import vector_to_array
        keep = df.columns
        out = self.model.transform(_text_features(df, text_col))
        out = out.select(*keep, vector_to_array(F.col("_probability")).alias("_p"))
        return _with_probabilities(out, "_p")


# --- any Python model, in Arrow batches ---------------------------------------

_MODELS: dict[str, Callable] = {}
_MODELS_LOCK = threading.Lock()


def _cached_model(name: str, loader: Callable[[], Callable]) -> Callable:
    with _MODELS_LOCK:
        if name not in _MODELS:
            _MODELS[name] = loader()
        return _MODELS[name]


class BatchUDFScorer:
    """Scores texts with a Python model in batches.

    ``loader`` returns a function from a list of texts to an ``(n, 3)`` array of
    class scores (logits).  It runs once per Python worker process and the
    result is cached under ``name``; each Arrow batch is scored in one call.
    """

    def __init__(self, loader: Callable[[], Callable], name: str, batch_size: int = 256):
        self.loader = loader
        self.name = name
        self.batch_size = batch_size

    def udf(self):
        loader, name, batch_size = self.loader, self.name, self.batch_size
        schema = T.ArrayType(T.DoubleType())

        @F.pandas_udf(schema)
        def logits_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            predict = _cached_model(name, loader)
            for texts in batches:
                out = []
                values = texts.tolist()
                for i in range(0, len(values), batch_size):
                    chunk = values[i:i + batch_size]
                    present = [t for t in chunk if t is not None]
                    scores = iter(np.asarray(predict(present), dtype=float)) if present else iter(())
                    for t in chunk:
                        out.append(None if t is None else [float(x) for x in next(scores)])
                yield pd.Series(out)

        return logits_udf

    def score(self, df: DataFrame, text_col: str = "masked_text") -> DataFrame:
        logits = self.udf()(F.col(text_col))
        out = df.withColumn("_logits", logits)
        a, b, c = F.col("_logits")[0], F.col("_logits")[1], F.col("_logits")[2]
        pn, pu, pp = softmax3(a, b, c)
        return (out.withColumn("p_negative", pn).withColumn("p_neutral", pu)
                .withColumn("p_positive", pp)
                .withColumn("label", argmax_label(a, b, c))
                .drop("_logits"))


def lexicon_batch_model() -> Callable:
    """The word-list scorer as a Python batch model (texts must be masked already)."""
    import re

    pos_words, neg_words = set(lexicon.POSITIVE_WORDS), set(lexicon.NEGATIVE_WORDS)
    runs = re.compile("[a-z]+")

    def predict(texts: list[str]) -> np.ndarray:
        rows = []
        for t in texts:
            found = runs.findall(t.lower())
            rows.append([sum(w in neg_words for w in found), lexicon.NEUTRAL_LOGIT,
                         sum(w in pos_words for w in found)])
        return np.asarray(rows, dtype=float)

    return predict


def text_windows(tokenizer, texts: list[str]) -> tuple[list, np.ndarray]:
    """Encodings that cover the whole of every text, and the index of the text each belongs to.

    The tokenizer's truncation length is the length of a window.
    """
    windows, owners = [], []
    for i, first in enumerate(tokenizer.encode_batch(texts)):
        parts = [first, *first.overflowing]
        windows += parts
        owners += [i] * len(parts)
    return windows, np.asarray(owners, dtype=np.int64)


def onnx_model_loader(model_path: str, tokenizer_path: str, max_length: int = 128) -> Callable[[], Callable]:
    """Loader for a three-class sequence classifier exported to ONNX.

    Texts are tokenized with a Hugging Face ``tokenizer.json`` and padded.  A
    text longer than ``max_length`` tokens is scored in several windows, whose
    logits are averaged by their number of tokens.  Needs ``onnxruntime`` and ``tokenizers`` on
    the workers and both files on shared storage.
    """
    def load() -> Callable:
        import onnxruntime
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(tokenizer_path)
        tok.enable_truncation(max_length)
        tok.enable_padding(length=None)
        session = onnxruntime.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        names = {i.name for i in session.get_inputs()}

        def predict(texts: list[str]) -> np.ndarray:
            enc, owners = text_windows(tok, texts)
            mask = np.asarray([e.attention_mask for e in enc], dtype=np.int64)
            feeds = {"input_ids": np.asarray([e.ids for e in enc], dtype=np.int64), "attention_mask": mask}
            logits = session.run(None, {k: v for k, v in feeds.items() if k in names})[0]
            weights = np.maximum(mask.sum(axis=1), 1)[:, None]
            sums, totals = np.zeros((len(texts), logits.shape[1])), np.zeros((len(texts), 1))
            np.add.at(sums, owners, logits * weights)
            np.add.at(totals, owners, weights)
            return sums / totals

        return predict

    return load
