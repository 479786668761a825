"""Language inference: a multinomial naive Bayes classifier in Spark SQL.

Repositories with a known language are the training set; each repository is
a bag of tokens from its short name, its topic tags and its whole
description.  Tokens are counted per repository once and
materialised; training is then a grouped count over that bag.  A token's weights for
up to 16 languages share a row, so scoring joins each token of a document to one row
instead of one per language, and sums those rows per document.  No step gathers
documents or the model on one machine.

With Laplace smoothing ``alpha``, the log-likelihood of class c is

    log prior(c) + n(doc) * log(alpha / Z(c)) + sum_t n(t, doc) * log((count(t, c) + alpha) / alpha)

where Z(c) = tokens of c + alpha * vocabulary size.  The sum only has terms
for tokens seen with c.  For classes that share no token with a document it is
empty, and their scores follow from the document's length alone; the best of them
competes with the others.

Repositories are dealt to folds.  Each is judged by what the labeled repositories
of all other folds teach: all counts minus those of its own fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import checkpoint_root

SMOOTHING = 1.0
LANES = 16  # languages whose weights share a row


def repo_tokens(repos: DataFrame) -> DataFrame:
    """``(id, language, token)`` rows: lower-cased words of the short name and the description, and each topic tag
    prefixed with ``#``."""
    rows = repos
    short_name = F.substring_index(F.coalesce(F.col("name"), F.lit("")), "/", -1)
    text = F.concat_ws(" ", short_name, F.coalesce(F.col("description"), F.lit("")))
    words = rows.select("id", "language",
                        F.explode(F.split(F.lower(text), "[^\\p{L}\\p{N}]+")).alias("token"))
    tags = rows.select("id", "language", F.explode("topics").alias("tag")).select(
        "id", "language", F.concat(F.lit("#"), F.lower(F.col("tag"))).alias("token"))
    return words.unionByName(tags).where(~F.col("token").isin("", "#"))


def token_bag(repos: DataFrame, fold: Column) -> DataFrame:
    """``(id, fold, language, token, k, n_tokens)``: how often each token occurs
    in each repository and the repository's token count.

    Materialised once (reliable checkpoint) because training and scoring
    both read it and tokenizing whole descriptions is the expensive step.
    Map-side combining reduces each repository's tokens before the shuffle.
    """
    checkpoint_root(repos.sparkSession)
    counted = repo_tokens(repos).groupBy("id", "language", "token").agg(F.count(F.lit(1)).alias("k"))
    return (counted.withColumn("fold", fold)
            .withColumn("n_tokens", F.sum("k").over(Window.partitionBy("id", "fold")))
            .checkpoint(eager=True))


def _classes(docs: DataFrame, bag: DataFrame, tokens: DataFrame, alpha: float) -> DataFrame:
    """What each fold's model knows of each language apart from its tokens:
    ``(fold, language, block, lane, d_train, log_prior, log_unseen)``.

    ``block`` and ``lane`` say which row and column hold the language's token
    weights.  The vocabulary of a fold's model has every labeled token except those
    seen only in that fold.
    """
    vocabulary = (tokens.groupBy(F.col("first_labeled").alias("fold"))
                  .agg(F.count(F.lit(1)).alias("n_first"), F.count_if(F.col("first_labeled") == F.col("last_labeled")).alias("n_only")))
    cells = (docs.groupBy("fold", "language").agg(F.count(F.lit(1)).alias("docs"))
             .join(bag.groupBy("fold", "language").agg(F.sum("k").alias("tokens")), ["fold", "language"], "left")
             .checkpoint(eager=True))
    folds = (cells.select("fold").distinct().join(vocabulary.where("fold IS NOT NULL"), "fold", "left").na.fill(0)
             .select("fold", (F.sum("n_first").over(Window.partitionBy()) - F.col("n_only")).alias("vocabulary")))
    per_language = Window.partitionBy("language")
    others = lambda column: F.sum(column).over(per_language) - F.coalesce(F.col(column), F.lit(0))
    place = F.row_number().over(Window.orderBy("language")) - 1
    return (cells.where("language IS NOT NULL").select("language").distinct()
            .select("language", F.floor(place / LANES).alias("block"), (place % LANES).alias("lane"))
            .join(folds)
            .join(cells, ["fold", "language"], "left")
            .withColumn("d_train", others("docs")).withColumn("t_train", F.coalesce(others("tokens"), F.lit(0)))
            .where("d_train > 0")
            .select("fold", "language", "block", "lane", "d_train",
                    F.log(F.col("d_train") / F.sum("d_train").over(Window.partitionBy("fold"))).alias("log_prior"),
                    F.log(F.lit(alpha) / (F.col("t_train") + F.lit(alpha) * F.col("vocabulary"))).alias("log_unseen"))
            .checkpoint(eager=True))


def _weights(bag: DataFrame, asked: DataFrame, classes: DataFrame, alpha: float) -> DataFrame:
    """``(fold, token, block, w0, w1, ...)``: the evidence ``log((count + alpha) / alpha)``
    of each token that ``asked`` holds, for each language of a block."""
    lanes = range(LANES)
    places = classes.select("language", "block", "lane").distinct()
    own = (bag.join(places, "language").groupBy("fold", "token", "block")
           .agg(*[F.sum(F.when(F.col("lane") == i, F.col("k")).otherwise(0)).alias(f"own{i}") for i in lanes]))
    overall = own.groupBy("token", "block").agg(*[F.sum(f"own{i}").alias(f"all{i}") for i in lanes])
    count = lambda i: F.col(f"all{i}") - F.coalesce(F.col(f"own{i}"), F.lit(0))
    return (asked.select("fold", "token").distinct().join(overall, "token")
            .join(own, ["fold", "token", "block"], "left")
            .select("fold", "token", "block", *[F.log((count(i) + F.lit(alpha)) / F.lit(alpha)).alias(f"w{i}") for i in lanes]))


def classified(repos: DataFrame, fold: Column, asked: Column, alpha: float = SMOOTHING) -> DataFrame:
    """The most likely language of each repository for which ``asked`` holds, learned
    from the labeled repositories of all other folds: ``(id, fold, language, guess,
    score, majority)``.

    ``fold`` and ``asked`` are expressions over id and language.  Ties go to the
    smaller name.  ``majority`` is the most common language of the other folds.
    """
    known = repos.where("language IS NULL OR language <> ''").select("id", "name", "language", "description", "topics")
    docs = known.select("id", "language", fold.alias("fold"))
    bag = token_bag(known, fold)
    labeled_fold = F.when(F.col("language").isNotNull(), F.col("fold"))
    tokens = bag.groupBy("token").agg(F.min(labeled_fold).alias("first_labeled"), F.max(labeled_fold).alias("last_labeled"),
                                      F.min("fold").alias("first"), F.max("fold").alias("last")).checkpoint(eager=True)
    classes = _classes(docs, bag, tokens, alpha)
    # A token teaches a fold something only if another fold's labeled repositories have it too.
    telling = bag.join(tokens.where("first_labeled IS NOT NULL AND first < last"), "token", "left_semi").checkpoint(eager=True)
    asked_bag = telling.where(asked)

    rank = lambda score, language: F.struct((-score).alias("s"), language.alias("l"))
    collected = F.collect_list(F.struct("language", "lane", "log_prior", "log_unseen")).alias("_classes")
    evidence = (asked_bag.select("id", "fold", "token", "k", "n_tokens")
                .join(_weights(telling, asked_bag, classes, alpha), ["fold", "token"])
                .groupBy("id", "fold", "block")
                .agg(F.max("n_tokens").alias("n"), *[F.sum(F.col("k") * F.col(f"w{i}")).alias(f"w{i}") for i in range(LANES)])
                .select("id", "fold", "block", "n", F.array(*[f"w{i}" for i in range(LANES)]).alias("_evidence")))
    score = lambda c: c["log_prior"] + F.col("n") * c["log_unseen"] + F.get("_evidence", c["lane"])
    best = (evidence.join(classes.groupBy("fold", "block").agg(collected), ["fold", "block"])
            .select("id", "fold", F.array_min(F.transform("_classes", lambda c: rank(score(c), c["language"]))).alias("_best"))
            .groupBy("id", "fold").agg(F.min("_best").alias("_best")))

    lengths = bag.where(asked).groupBy("id", "fold").agg(F.max("n_tokens").alias("n_tokens"))
    tables = classes.groupBy("fold").agg(collected, F.min(rank(F.col("d_train"), F.col("language"))).alias("_most"))
    n = F.coalesce(F.col("n_tokens"), F.lit(0))
    alone = F.array_min(F.transform("_classes", lambda c: rank(c["log_prior"] + n * c["log_unseen"], c["language"])))
    return (docs.where(asked).join(best, ["id", "fold"], "left").join(lengths, ["id", "fold"], "left").join(tables, "fold", "left")
            .withColumn("_pick", F.least("_best", alone))
            .select("id", "fold", "language", F.col("_pick.l").alias("guess"), (-F.col("_pick.s")).alias("score"),
                    F.col("_most.l").alias("majority")))


def language_inference(repos: DataFrame, alpha: float = SMOOTHING) -> DataFrame:
    """Predict the language of repositories that have none, learned from
    those that do: ``(id, name, predicted_language, score)``."""
    missing = F.col("language").isNull()
    guesses = classified(repos, missing.cast("int"), missing, alpha)
    return (repos.where(missing).select("id", "name").join(guesses, "id")
            .select("id", "name", F.col("guess").alias("predicted_language"), "score"))


def cross_validated_predictions(repos: DataFrame, folds: int = 5, alpha: float = SMOOTHING) -> DataFrame:
    """K-fold cross-validated predictions for every labeled repository:
    ``(id, fold, language, guess, majority)``.

    Repositories are assigned to ``folds`` folds by a hash of their id, so every
    labeled repository is tested exactly once, and all folds are trained in one pass.
    """
    fold = F.pmod(F.xxhash64("id"), F.lit(folds)).cast("int")
    labeled = repos.where("language <> ''")
    return classified(labeled, fold, F.lit(True), alpha).drop("score")


def cross_validated_accuracy(repos: DataFrame, folds: int = 5, alpha: float = SMOOTHING) -> DataFrame:
    """Cross-validated accuracy over every labeled repository beside the
    majority-class baseline: ``(tested, accuracy, baseline)``."""
    judged = cross_validated_predictions(repos, folds, alpha)
    return judged.agg(F.count(F.lit(1)).alias("tested"),
                      F.avg((F.col("guess") == F.col("language")).cast("double")).alias("accuracy"),
                      F.avg((F.col("majority") == F.col("language")).cast("double")).alias("baseline"))
