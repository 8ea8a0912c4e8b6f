"""Run one job from the command line.

    python -m pagesift <job> <tables_dir> [--master local[8]] [--show N | --output PATH]

``--show`` prints the first rows; ``--output`` writes the full result as Parquet.
``python -m pagesift --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pagesift.plans import classifier, end_to_end, gold, publish, raw_zone, scans, streams, text_features, topic, uploads, zone_upkeep

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (gold, ["cleaning_audit", "label_dictionary", "class_balance_by_split", "extraction_failure_rate_by_class",
                "preview_gold", "sample_gold", "assign_folds", "text_length_quantiles", "majority_class_baseline",
                "gold_path_conflicts", "split_leakage_audit", "settle_repeated_extractions"]),
        (text_features, ["tokenize_gold", "fit_vocabulary", "fit_idf", "tfidf_features", "feature_shape",
                         "out_of_vocabulary_docs", "approx_vocabulary_size", "approx_frequent_terms",
                         "characteristic_terms_by_class", "similar_training_pages"]),
        (classifier, ["train_document_classifier", "evaluate_holdout", "predict_documents",
                      "misclassified_test_documents", "confidence_by_class", "spot_check_predictions",
                      "model_roundtrip", "cross_validate_classifier", "cross_validate_refit", "tune_classifier",
                      "calibrate_confidence"]),
        (scans, ["number_within_split", "cap_per_split", "fit_image_sizes", "storage_paths", "wire_roundtrip",
                 "inspect_dataset_splits", "payload_gate", "class_folder_layout"]),
        (publish, ["normalize_images", "publish_labelled_images", "publish_summary", "publish_rejects"]),
        (topic, ["decode_image_messages", "quarantine_bad_messages", "landed_folder_counts",
                 "approx_distinct_landed_paths", "topic_payload_size_quantiles", "topic_resend_audit",
                 "image_reject_reasons"]),
        (raw_zone, ["catalogue_raw_zone", "extract_text_gold", "classify_raw_pages", "analyse_uploads"]),
        (end_to_end, ["retrain_from_raw_zone"]),
        (zone_upkeep, ["pack_raw_zone"]),
        (uploads, ["normalize_page_text", "text_snippets", "accept_upload_types", "resolve_inbound_paths",
                   "quarantine_inbound_events", "inbound_reannouncements", "recover_missed_uploads"]),
        (streams, ["land_image_stream", "stream_split_counts", "hourly_landings", "land_and_catalogue",
                   "ingest_labelled_dataset", "announce_inbound_uploads", "classify_and_route_inbound",
                   "stream_route_counts", "archive_name_collisions", "trace_uploads"]),
    ]
    for name in names
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pagesift", description="Run one pagesift job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8] (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", default=None,
                        help="write the full result as Parquet to this new folder instead of printing")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")

    from pagesift.operators.ranking import temporary_tables
    from pagesift.session import build_session

    spark = build_session(master=args.master)
    with temporary_tables(spark):
        result = JOBS[args.job](spark, args.tables_dir)
        if args.output:
            result.write.parquet(args.output)  # an existing folder is an error, never replaced
        else:
            result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
