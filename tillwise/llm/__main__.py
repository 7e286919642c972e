"""`python -m tillwise.llm JOB DATA_DIR [options]` runs one of the corpus reports."""

from tillwise.cli import main
from tillwise.llm import jobs

REPORTS = (
    jobs.url_filter,
    jobs.language_id,
    jobs.quality_rules,
    jobs.quality_scores,
    jobs.license_scan,
    jobs.exact_dedup,
    jobs.near_dedup,
    jobs.substring_dedup,
    jobs.suffix_array_dedup,
    jobs.decontamination,
    jobs.source_divergence_audit,
    jobs.tokenizer_alignment,
    jobs.token_translations,
    jobs.best_fit_packing,
)

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
