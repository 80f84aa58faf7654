"""Learned models: held-out quality against simple baselines."""

from collections import Counter

from mailframe.operators import learn
from mailframe.sources.tables import read_deliveries, read_records

from tests.conftest import tables


def test_folder_classifier_beats_majority(spark):
    records = read_records(spark, f"{tables('sf0.1')}/mail_files.parquet")
    _, predictions = learn.folder_classifier(records)
    rows = predictions.collect()
    assert rows and all(r.held_out for r in rows)
    accuracy = sum(r.folder == r.predicted_folder for r in rows) / len(rows)
    majority = Counter(r.folder for r in rows).most_common(1)[0][1] / len(rows)
    assert accuracy > majority + 0.03, (accuracy, majority)


def test_reply_model_ranks_answered_mail_higher(spark):
    deliveries = read_deliveries(spark, f"{tables('sf0.1')}/stored_deliveries.parquet")
    _, predictions = learn.reply_likelihood_model(deliveries)
    rows = predictions.collect()
    pos = [r.probability for r in rows if r.answered == 1]
    neg = [r.probability for r in rows if r.answered == 0]
    assert pos and neg
    auc = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert auc > 0.55


def test_folder_examples_never_read_folder_headers(spark):
    # Made-up record whose X-Folder header names its folder.
    rows = [("maildir/doe-j/sent/1.", b"From: j.doe@x.example\nTo: a@x.example\nSubject: Hi\nX-Folder: sent\n\nbody")]
    df = spark.createDataFrame(rows, "path string, content binary")
    example = learn.folder_examples(df).first()
    assert example.folder == "sent"
    assert "x-folder" not in example.text and "__from_owner__" in example.text
