"""Models learned from the corpus with Spark ML (distributed fitting, no driver-side data).

Both models are evaluated on a held-out split chosen by a hash of the
Message-ID, so the filed copies of one message never straddle training and
evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.functions.headers import mail_body
from mailframe.operators.parse import extract_headers
from mailframe.operators.reply_facts import answered_originals
from mailframe.operators.rows import keep_where
from mailframe.session import scratch_path


def _held_out(key) -> F.Column:
    """True for about a fifth of the keys, chosen by hash (stable across runs)."""
    return F.pmod(F.xxhash64(key), F.lit(5)) == 0


def folder_examples(records: DataFrame) -> DataFrame:
    """Filed mail records as labelled examples: ``path, id, owner, folder, text, body, held_out``.

    The label is the FOLDER part of ``maildir/OWNER/FOLDER/NAME``.  The text
    combines flags (the owner's surname in the sender or recipient list, a
    copy list, several recipients, a reply or forward prefix), the mailbox with
    whether it sent the message, the sender domain and the subject; the body is
    whole.  Headers that name the folder itself are never used.
    """
    parts = F.split(F.col("path"), "/")
    filed = records.where((F.size(parts) >= 4) & (F.get(parts, 0) == F.lit("maildir")))
    with_body = filed.select(
        "path",
        "content",
        F.get(parts, 1).alias("owner"),
        F.get(parts, 2).alias("folder"),
        mail_body("content").alias("body"),
    )
    headers = extract_headers(with_body, keep=("owner", "folder", "body"))
    surname = F.lower(F.substring_index(F.col("owner"), "-", 1))

    def mentions_owner(col: str) -> F.Column:
        value = F.lower(F.coalesce(F.col(col), F.lit("")))
        return F.when(F.length(surname) > 0, F.instr(value, surname) > 0).otherwise(F.lit(False))

    def flag(cond: F.Column, name: str) -> F.Column:
        return F.when(cond, F.lit(f"__{name}__")).otherwise(F.lit(f"__not_{name}__"))

    sender = F.lower(F.coalesce(F.col("from_text"), F.lit("")))
    recipients = F.size(F.split(F.coalesce(F.col("to_text"), F.lit("")), ","))
    subject = F.lower(F.coalesce(F.col("subject"), F.lit("")))
    text = F.concat_ws(
        " ",
        flag(mentions_owner("from_text"), "from_owner"),
        flag(mentions_owner("to_text"), "to_owner"),
        flag(F.col("cc_text").isNotNull(), "copied"),
        flag(recipients > 1, "several_recipients"),
        flag(subject.rlike("^\\s*(re|fw|fwd)\\s*:"), "reply_or_forward"),
        F.concat(F.lit("__domain_"), F.substring_index(sender, "@", -1)),
        F.concat_ws("_", F.lit("__mailbox"), "owner", F.when(mentions_owner("from_text"), "sent").otherwise("received")),
        subject,
    )
    return headers.select(
        "path",
        F.col("message_id").alias("id"),
        "owner",
        "folder",
        F.lower(text).alias("text"),
        F.lower(F.coalesce("body", F.lit(""))).alias("body"),
        _held_out(F.coalesce(F.col("message_id"), F.col("path"))).alias("held_out"),
    )


def folder_classifier(records: DataFrame, num_features: int = 1 << 16, smoothing: float = 0.1):
    """Fit a folder classifier on filed mail; return ``(model, held-out predictions)``.

    Pipeline: tokens, hashed term counts, then multinomial naive Bayes.  The
    words of a body, however long, weigh as much together as one header term.
    Naive Bayes fits in one aggregation pass whatever the number of folders.
    A message goes to the likeliest folder that its own mailbox had mail in; only in a
    mailbox without any, all folders count.  Predictions have ``path, folder,
    predicted_folder, held_out``.  Without mail to learn from the model is None
    and there are no predictions.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    examples = folder_examples(records)
    train = keep_where(examples, ~F.col("held_out"))
    test = keep_where(examples, F.col("held_out"))
    if train.isEmpty():
        return None, train.select("path", "folder", F.col("folder").alias("predicted_folder"), "held_out")
    labels = StringIndexer(inputCol="folder", outputCol="label", handleInvalid="keep").fit(train)
    pipeline = Pipeline(stages=[
        labels,
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[^a-z0-9_@.]+"),
        HashingTF(inputCol="tokens", outputCol="header_terms", numFeatures=num_features),
        RegexTokenizer(inputCol="body", outputCol="words", pattern="[^a-z0-9_@.]+"),
        HashingTF(inputCol="words", outputCol="body_terms", numFeatures=num_features),
        Normalizer(inputCol="body_terms", outputCol="body_shares", p=1.0),
        VectorAssembler(inputCols=["header_terms", "body_shares"], outputCol="features"),
        NaiveBayes(modelType="multinomial", smoothing=smoothing),
    ])
    model = pipeline.fit(train)
    own = labels.transform(train).groupBy("owner").agg(F.collect_set(F.col("label").cast("int")).alias("own"))
    scored = model.transform(test).select("path", "owner", "folder", "held_out", "prediction", vector_to_array("rawPrediction").alias("logs"))
    likeliest = F.array_max(F.transform("own", lambda label: F.struct(F.get("logs", label).alias("log"), label.alias("label"))))["label"]
    names = F.array(*map(F.lit, labels.labels))
    predicted = F.get(names, F.coalesce(likeliest, F.col("prediction").cast("int"))).alias("predicted_folder")
    return model, scored.join(own, "owner", "left").select("path", "folder", predicted, "held_out")


def reply_examples(deliveries: DataFrame) -> DataFrame:
    """Answerable messages with features and whether they drew a reply.

    One row per answerable id: ``id, answered`` (0/1), numeric features and
    ``held_out``.  Features: recipient count, broadcast flag, subject length
    and word count, reply/forward prefix, UTC hour and weekday, and the
    sender's message volume.
    """
    answerable = deliveries.where(
        F.col("id").isNotNull() & F.col("sender").isNotNull() & F.col("subject").isNotNull()
        & (F.col("subject") != "") & (F.col("recipients_count") >= 1) & F.col("date").isNotNull()
    )
    messages = answerable.groupBy("id").agg(
        F.min(F.struct("date", "sender", "subject")).alias("m"), F.max("recipients_count").alias("recipients_count")
    ).select("id", "m.*", "recipients_count")
    volume = deliveries.where(F.col("sender").isNotNull()).groupBy("sender").agg(
        F.count_distinct("id").alias("sender_messages")
    )
    answered = answered_originals(deliveries).select("id").distinct().withColumn("answered", F.lit(1.0))
    subject = F.col("subject")
    return (
        messages.join(volume, "sender", "left")
        .join(answered, "id", "left")
        .select(
            "id",
            F.coalesce(F.col("answered"), F.lit(0.0)).alias("answered"),
            F.col("recipients_count").cast("double").alias("recipients"),
            (F.col("recipients_count") > 1).cast("double").alias("broadcast"),
            F.length(subject).cast("double").alias("subject_length"),
            F.size(F.split(F.trim(subject), "\\s+")).cast("double").alias("subject_words"),
            F.lower(subject).rlike("^\\s*(re|fw|fwd)\\s*:").cast("double").alias("prefixed"),
            F.floor(F.pmod(F.unix_seconds("date"), F.lit(86400)) / 3600).cast("double").alias("hour"),
            F.dayofweek(F.date_from_unix_date(F.floor(F.unix_seconds("date") / 86400).cast("int")))
            .cast("double").alias("weekday"),
            F.log1p(F.coalesce(F.col("sender_messages"), F.lit(0))).cast("double").alias("sender_volume"),
            _held_out(F.col("id")).alias("held_out"),
        )
    )


REPLY_FEATURES = ["recipients", "broadcast", "subject_length", "subject_words", "prefixed", "hour", "weekday",
                  "sender_volume"]


def reply_likelihood_model(deliveries: DataFrame, max_iter: int = 100):
    """Fit a logistic model of whether an answerable message draws a reply.

    Returns ``(model, held-out predictions)`` with ``id, answered,
    probability`` (of a reply) and ``held_out``.  Without messages to learn from the
    model is None and there are no predictions.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Learning reads the examples several times, so the replies are matched once.
    path = scratch_path(deliveries.sparkSession, "reply-examples")
    reply_examples(deliveries).write.parquet(path)
    examples = deliveries.sparkSession.read.parquet(path)
    train = examples.where(~F.col("held_out"))
    if train.isEmpty():
        return None, train.select("id", "answered", F.lit(None).cast("double").alias("probability"), "held_out")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=REPLY_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="answered", maxIter=max_iter, regParam=0.001),
    ])
    model = pipeline.fit(train)
    scored = model.transform(examples.where("held_out"))
    predictions = scored.select(
        "id", "answered", F.get(vector_to_array("probability"), 1).alias("probability"), "held_out"
    )
    return model, predictions
