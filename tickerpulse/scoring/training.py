"""Training the stand-in sentiment classifier on the human labels, and finding a model to use.

Examples are the posts whose human majority label is known, read as masked
text.  Posts whose id, as an integer, is divisible by 5 are held out and never
trained on.  A trained model is saved to a folder and loaded from there, so
the jobs of one session that need a model train it once per input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import id_number
from tickerpulse.functions.text import mask_text
from tickerpulse.operators.labels import human_label_majority
from tickerpulse.scoring.model import TrainedScorer, fit_text_classifier
from tickerpulse.session import checkpoint_root, work_folder
from tickerpulse.sources import tables
from tickerpulse.sources.drain import _exists

# Posts whose id, as an integer, is divisible by this are held out of training.
HOLDOUT_MODULUS = 5

_SAVED: dict[tuple[str, str], str] = {}


def labelled_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, masked_text, label) for every post with a human majority label."""
    majority = human_label_majority(tables.post_labels(spark, base_dir)).where(F.col("majority").isNotNull())
    posts = tables.posts(spark, base_dir).select("id", "text")
    # The join leaves the rows dealt by id, so repeats go without another shuffle.
    return (posts.join(majority.select(F.col("post_id").alias("id"), F.col("majority").alias("label")), "id")
            .dropDuplicates(["id"])
            .select("id", mask_text(F.col("text")).alias("masked_text"), "label"))


def held_out(post_id) -> F.Column:
    return (id_number(post_id) % HOLDOUT_MODULUS) == 0


def train_scorer(spark: SparkSession, base_dir: str, model_path: str | None = None) -> TrainedScorer:
    """Fit the classifier on the examples not held out; save it to ``model_path`` if given."""
    model = fit_text_classifier(labelled_examples(spark, base_dir).where(~held_out(F.col("id"))))
    scorer = TrainedScorer(model)
    if model_path:
        scorer.save(model_path)
        scorer = TrainedScorer(path=model_path)
    return scorer


def sentiment_model(spark: SparkSession, base_dir: str, scorer=None, model_path: str | None = None):
    """The scorer a model-based job uses.

    An explicit ``scorer`` wins, then a saved model at ``model_path``; else
    the classifier is trained on the labels in ``base_dir``, saved under the
    shared checkpoint folder, and reused by later jobs of the session.
    """
    if scorer is not None:
        return scorer
    if model_path:
        return TrainedScorer(path=model_path)
    key = (base_dir.rstrip("/"), checkpoint_root(spark))
    path = _SAVED.get(key)
    if path and _exists(spark, path):
        return TrainedScorer(path=path)
    path = f"{work_folder(spark, None, 'scorer')}/model"
    scorer = train_scorer(spark, base_dir, path)
    _SAVED[key] = path
    return scorer
