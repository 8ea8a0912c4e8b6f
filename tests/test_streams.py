"""Streaming jobs: stream equals batch, restarts resume without double counting."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagesift.functions import wire
from pagesift.operators import catalogue
from pagesift.operators import topic as topic_ops
from pagesift.plans import classifier, streams, uploads
from pagesift.sources.tables import TOPIC, FILE_LISTING, read_table
from pagesift.streaming import inbound, landing
from tests.compare import assert_same


def split_table(src: str, dest: str, parts: int, key: str) -> list[str]:
    """Copy a one-file table into ``parts`` files ordered by ``key`` (like a growing topic)."""
    table = pq.read_table(src).sort_by(key)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        f = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), f)
        files.append(f)
    return files


def staged(tmp_path, files, upto):
    """A topic folder holding the first ``upto`` files."""
    stage = tmp_path / "topic"
    stage.mkdir(exist_ok=True)
    for f in files[:upto]:
        target = stage / os.path.basename(f)
        if not target.exists():
            os.link(f, target)
    return str(stage)


def test_landing_stream_equals_batch_across_restart(spark, sf001, tmp_path):
    files = split_table(f"{sf001}/image_topic.parquet", str(tmp_path / "all"), 4, "topic_offset")
    state, raw_root = str(tmp_path / "state"), str(tmp_path / "raw")
    for upto in (2, 4):  # second run restarts from the checkpoint with two new files
        folder = staged(tmp_path, files, upto)
        stream = spark.readStream.schema(TOPIC).option("maxFilesPerTrigger", 1).parquet(folder)
        landing.start_landing(stream, raw_root, state, folders=["train/letter_class_0"]).awaitTermination()
    got = {r.path: (bytes(r.content), r.n_writes) for r in landing.landed_result(spark, state, raw_root).collect()}
    batch = topic_ops.landed_files(topic_ops.valid_records(
        topic_ops.decode_image_messages(read_table(spark, sf001, "image_topic"))))
    want = {r.path: (bytes(r.content), r.n_writes) for r in batch.collect()}
    assert got == want
    for path, (content, _) in want.items():
        with open(os.path.join(raw_root, path), "rb") as fh:
            assert fh.read() == content
    assert os.path.isdir(os.path.join(raw_root, "train/letter_class_0"))


def test_landing_batch_replay_is_idempotent(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    handler = landing._land_batch(str(tmp_path / "raw"), f"{state}/log", f"{state}/rejects")
    batch = read_table(spark, sf001, "image_topic")
    handler(batch, 0)
    handler(batch, 0)  # a crash before the checkpoint commit replays the same batch id
    once = {r.path: r.n_writes for r in landing.landed_result(spark, state, str(tmp_path / "raw")).collect()}
    batch_counts = {r.path: r.n_writes for r in topic_ops.landed_files(topic_ops.valid_records(
        topic_ops.decode_image_messages(batch))).collect()}
    assert once == batch_counts


def test_late_older_records_leave_newer_files(spark, tmp_path):
    state, raw_root = str(tmp_path / "state"), str(tmp_path / "raw")
    handler = landing._land_batch(raw_root, f"{state}/log", f"{state}/rejects")
    # records made up for the test: an empty page, a folder that looks hidden, and one page sent three times
    sent = [(5, "memo", 1, "new"), (3, "memo", 1, "old"), (9, "memo", 1, "newest"), (1, "_draft", 2, "d"), (2, "memo", 3, "")]
    message = wire.encode_image_message("id", F.lit("train"), F.lit(4), "category", F.lit(1), F.lit(1), "image")
    for number, record in enumerate(sent):
        batch = spark.createDataFrame([record], "topic_offset long, category string, id long, image string")
        handler(batch.select("topic_offset", message.alias("value")), number)
    got = {r.path: (bytes(r.content), r.n_writes) for r in landing.landed_result(spark, state, raw_root).collect()}
    assert got == {"train/memo_class_4/img_1.jpg": (b"newest", 3), "train/_draft_class_4/img_2.jpg": (b"d", 1),
                   "train/memo_class_4/img_3.jpg": (b"", 1)}
    for root in (raw_root, f"file://{raw_root}"):
        assert {r.path.removeprefix(root + "/") for r in catalogue.scan_files(spark, root).collect()} == set(got)


def test_a_batch_reads_the_offsets_of_its_own_records_only(spark, tmp_path):
    handler = landing._land_batch(str(tmp_path / "raw"), str(tmp_path / "log"), str(tmp_path / "rejects"))
    message = wire.encode_image_message("id", F.lit("train"), F.lit(4), F.lit("memo"), F.lit(1), F.lit(1), F.lit("x"))

    def land(first, batch_id):
        ids = spark.range(first, first + 3)
        handler(ids.select((F.col("id") + 10 * batch_id).alias("topic_offset"), message.alias("value")), batch_id)

    for number, first in enumerate([0, 5000, 10_000, 15_000]):
        land(first, number)
    index = tmp_path / "log_offsets" / "train"
    assert len(list(index.glob("*.parquet"))) == 4
    for old in sorted(index.glob("*.parquet"))[1:]:
        old.write_bytes(b"not to be read")
    land(1, 4)  # late records of the first range, one of them new


def test_hours_equal_batch_across_restart(spark, sf001, tmp_path):
    files = split_table(f"{sf001}/image_topic.parquet", str(tmp_path / "all"), 3, "topic_offset")
    for upto in (1, 3):
        stream = spark.readStream.schema(TOPIC).option("maxFilesPerTrigger", 1).parquet(staged(tmp_path, files, upto))
        landing.start_hourly_counts(stream, str(tmp_path / "state")).awaitTermination()
    assert_same(landing.hourly_counts_result(spark, str(tmp_path / "state")), streams.HOURLY_LANDINGS_SQL, sf001)


def test_split_counts_across_restart(spark, sf001, tmp_path):
    files = split_table(f"{sf001}/image_topic.parquet", str(tmp_path / "all"), 3, "topic_offset")
    state = str(tmp_path / "state")
    for upto in (1, 3):
        folder = staged(tmp_path, files, upto)
        stream = spark.readStream.schema(TOPIC).parquet(folder)
        landing.start_split_counts(stream, state).awaitTermination()
    got = {r.split: r.n for r in landing.split_counts_result(spark, state).collect()}
    valid = topic_ops.decode_image_messages(read_table(spark, sf001, "image_topic")).filter("valid")
    want = {r.split: r["count"] for r in valid.groupBy("split").count().collect()}
    for s in ("train", "test", "validation"):
        assert got[s] == want.get(s, 0)
    assert got["total"] == sum(want.values())


def test_announce_once_across_restart(spark, sf001, tmp_path):
    files = split_table(f"{sf001}/landing_files.parquet", str(tmp_path / "all"), 2, "path")
    state, topic_dir = str(tmp_path / "state"), str(tmp_path / "inbound")
    for upto in (1, 2, 2):  # the last run finds nothing new
        folder = staged(tmp_path, files, upto)
        stream = spark.readStream.schema(FILE_LISTING).parquet(folder)
        inbound.start_announcer(stream, topic_dir, state).awaitTermination()
    got = sorted(r.file_path for r in inbound.announced_result(spark, topic_dir).collect())
    accepted = uploads.accept_upload_types(spark, sf001).filter("accepted").collect()
    want = sorted(r.path.removeprefix("file:/srv/intake/") for r in accepted)
    assert got == want
    assert {r.status for r in inbound.announced_result(spark, topic_dir).collect()} == {"INBOUND"}


def test_routing_laws(spark, sf001):
    state = streams.run_routing(spark, sf001)
    archived = inbound.archive_result(spark, state).collect()
    collisions = inbound.collision_result(spark, state).collect()
    rejects = inbound.reject_result(spark, state).collect()
    routable = uploads.resolve_inbound_paths(spark, sf001).filter("safe AND accepted AND exists").count()
    unreadable_uploads = {r.topic_offset for r in rejects if r.reason.startswith("upload is unreadable")}
    assert len(archived) + len(collisions) + len(unreadable_uploads) == routable
    assert len({r.archive_path for r in archived}) == len(archived)
    names = {r.category for r in classifier.class_names(spark, sf001).collect()} | {"unreadable"}
    assert {r.archive_path.split("/")[3] for r in archived} <= names
    winners = {r.archive_path: r.topic_offset for r in archived}
    assert all(c.topic_offset > winners[c.archive_path] for c in collisions)
    counts = streams.stream_route_counts(spark, sf001).collect()
    assert sum(r.n for r in counts) == len(archived)
    listing = read_table(spark, sf001, "landing_files").select(F.regexp_replace("path", "^file:", "").alias("p"), "content")
    content = {r.p: bytes(r.content) for r in listing.collect()}
    archive_root = f"{state}/archive_files"
    for r in archived:
        with open(os.path.join(archive_root, r.archive_path.removeprefix("/judiciary/classified/")), "rb") as fh:
            assert fh.read() == content[r.source_path]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_land_and_catalogue_inverts_paths(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    manifest = streams.land_and_catalogue(spark, tables_dir).collect()
    batch = topic_ops.valid_records(topic_ops.decode_image_messages(read_table(spark, tables_dir, "image_topic")))
    want = {("/data/raw/scans/" + r.path, r.split, r.slug, r.label) for r in batch.select("path", "split", "slug", "label").distinct().collect()}
    got = {(r.image_path, r.split, r.category, r.label) for r in manifest}
    assert got == want and len(manifest) == len(got)


def test_routing_restart_keeps_first_winner(spark, sf001, tmp_path):
    model, _ = classifier.trained_model(spark, sf001)
    names = classifier.class_names(spark, sf001)
    listing = read_table(spark, sf001, "landing_files")
    files = split_table(f"{sf001}/inbound_events.parquet", str(tmp_path / "all"), 3, "topic_offset")
    state = str(tmp_path / "state")
    for upto in (1, 3):  # the second run resumes from the checkpointed state
        folder = staged(tmp_path, files, upto)
        stream = spark.readStream.schema(TOPIC).option("maxFilesPerTrigger", 1).parquet(folder)
        for q in inbound.start_router(stream, model, names, listing, str(tmp_path / "archive"), state):
            q.awaitTermination()
    one_shot = streams.run_routing(spark, sf001)
    def archived(s):
        return sorted((r.archive_path, r.topic_offset) for r in inbound.archive_result(spark, s).collect())
    def collided(s):
        return sorted((r.topic_offset, r.winner_offset) for r in inbound.collision_result(spark, s).collect())
    def rejected(s):
        return sorted(r.topic_offset for r in inbound.reject_result(spark, s).collect())
    assert archived(state) == archived(one_shot)
    assert collided(state) == collided(one_shot)
    assert rejected(state) == rejected(one_shot)


def test_hot_path_and_uploads_read_by_name(spark, sf001, tmp_path):
    """Announcements and files made up for the test; two desks send a file of one name."""
    for desk, text in (("a", "letter about an invoice"), ("b", "letter about an invoice"), ("c", " ")):
        (tmp_path / "uploads" / desk).mkdir(parents=True)
        (tmp_path / "uploads" / desk / "page one.jpg").write_text(text)
    (tmp_path / "uploads/a/bad.jpg").write_bytes(b"\xff\xd8\xff")
    root, model = str(tmp_path), classifier.trained_model(spark, sf001)[0]
    path = F.when(F.col("id") < 100_000, "uploads/b/page one.jpg").otherwise(
        F.element_at(F.array(*map(F.lit, ["uploads/a/page one.jpg", "uploads/c/page one.jpg", "uploads/a/bad.jpg", "uploads/a/gone.jpg"])),
                     (F.col("id") - 99_999).cast("int")))
    events = spark.range(100_004).select((F.col("id") + 7).alias("topic_offset"), F.current_timestamp().alias("broker_ts"),
                                         wire.encode_inbound_message(path).alias("value"))
    events.write.parquet(f"{root}/topic")
    state = f"{root}/state"
    for q in inbound.start_router(spark.readStream.schema(TOPIC).parquet(f"{root}/topic"), model, classifier.class_names(spark, sf001),
                                  root, f"{root}/archive", state, working_dir=root):
        q.awaitTermination()
    archived = {r.source_path.removeprefix(root): r for r in inbound.archive_result(spark, state).collect()}
    assert archived.keys() == {"/uploads/b/page one.jpg", "/uploads/c/page one.jpg"}
    assert archived["/uploads/b/page one.jpg"].topic_offset == 7 and archived["/uploads/c/page one.jpg"].category == "Unreadable"
    collisions = inbound.collision_result(spark, state).groupBy("same_source").count().collect()
    assert {r.same_source: r["count"] for r in collisions} == {True: 99_999, False: 1}
    assert sorted(r.reason.split(":")[0] for r in inbound.reject_result(spark, state).collect()) == ["file does not exist", "upload is unreadable"]
    files = spark.createDataFrame([(f"file:{root}/uploads/{n}",) for n in ("a/page one.jpg", "b/page one.jpg", "a/bad.jpg", "x.jpg", "x.pdf")], "path string")
    outcomes = inbound.upload_outcomes(spark, state, files, spark.read.schema(TOPIC).parquet(f"{root}/topic"), root).collect()
    assert {r.path.rsplit("uploads/", 1)[1]: (r.outcome, r.n_announced, r.first_offset) for r in outcomes} == {
        "a/page one.jpg": ("collided", 1, 100_007), "b/page one.jpg": ("archived", 100_000, 7), "a/bad.jpg": ("rejected", 1, 100_009),
        "x.jpg": ("waiting", 0, None), "x.pdf": ("unsupported", 0, None)}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_every_upload_is_traced_to_one_end(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    traced = streams.trace_uploads(spark, tables_dir).collect()
    listing = [r.path for r in read_table(spark, tables_dir, "landing_files").select("path").collect()]
    assert sorted(r.path for r in traced) == sorted(listing)
    archived = sorted((r.archive_path, r.path.removeprefix("file:")) for r in traced if r.outcome == "archived")
    assert len(set(archived)) == len({a for a, _ in archived})
    assert sorted(set(archived)) == sorted((r.archive_path, r.source_path) for r in streams.classify_and_route_inbound(spark, tables_dir).collect())
    assert {r.archive_path for r in traced if r.outcome == "collided"} <= {a for a, _ in archived}
    missed = {r.file_path for r in uploads.recover_missed_uploads(spark, tables_dir).collect()}
    assert {r.path.removeprefix("file:/srv/intake/") for r in traced if r.outcome == "waiting"} == missed
    assert all((r.archive_path is not None) == (r.outcome in ("archived", "collided")) for r in traced)


def test_router_with_python_engine(spark, sf001, tmp_path):
    """A Python text engine runs inside the streaming router too (made-up engine: UTF-8 decode)."""
    from pagesift.operators import ocr

    model, _ = classifier.trained_model(spark, sf001)
    engine = ocr.PythonEngine(lambda: (lambda data: data.decode("utf-8")))
    stream = spark.readStream.schema(TOPIC).parquet(staged(tmp_path, split_table(
        f"{sf001}/inbound_events.parquet", str(tmp_path / "all"), 1, "topic_offset"), 1))
    state = str(tmp_path / "state")
    for q in inbound.start_router(stream, model, classifier.class_names(spark, sf001),
                                  read_table(spark, sf001, "landing_files"), str(tmp_path / "archive"), state,
                                  engine=engine):
        q.awaitTermination()
    one_shot = streams.run_routing(spark, sf001)
    assert (sorted(r.archive_path for r in inbound.archive_result(spark, state).collect())
            == sorted(r.archive_path for r in inbound.archive_result(spark, one_shot).collect()))
