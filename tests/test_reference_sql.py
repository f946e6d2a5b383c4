"""Each job against its DuckDB reference query, on the sf0.01 tables and on
the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from tabulon.plans import analytics as A
from tabulon.plans import counts as C
from tabulon.plans import exported as E
from tabulon.plans import landing as L
from tabulon.plans import matrices as M
from tabulon.plans import pay as P
from tabulon.plans import pay_gaps as G
from tabulon.plans import questions as Q
from tabulon.plans import release as R
from tabulon.plans import survey as S
from tabulon.sources.tables import read_table
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "response_counts": (S.response_counts_job, S.RESPONSE_COUNTS_SQL),
    "salary_stats": (S.salary_stats_job, S.SALARY_STATS_SQL),
    "annual_salaries": (S.annual_salaries_job, S.ANNUAL_SALARIES_SQL),
    "country_extract": (S.country_extract_job, S.COUNTRY_EXTRACT_SQL),
    "load_count_lines": (C.load_count_lines_job, C.LOAD_COUNT_LINES_SQL),
    "rank_saved_counts": (C.rank_saved_counts_job, C.RANK_SAVED_COUNTS_SQL),
    "top_saved_counts": (C.top_saved_counts_job, C.TOP_SAVED_COUNTS_SQL),
    "matrix_multiply": (M.matrix_multiply_job, M.MATRIX_MULTIPLY_SQL),
    "partial_products": (M.partial_products_job, M.PARTIAL_PRODUCTS_SQL),
    "matrix_cells_summed": (M.matrix_cells_summed_job, M.MATRIX_CELLS_SUMMED_SQL),
    "matrix_profile": (M.matrix_profile_job, M.MATRIX_PROFILE_SQL),
    "join_fanout_report": (M.join_fanout_report_job, M.JOIN_FANOUT_REPORT_SQL),
    "load_responses": (L.load_responses_job, L.LOAD_RESPONSES_SQL),
    "response_rejects": (L.response_rejects_job, L.RESPONSE_REJECTS_SQL),
    "merge_responses": (L.merge_responses_job, L.MERGE_RESPONSES_SQL),
    "late_files": (L.late_files_job, L.LATE_FILES_SQL),
    "hourly_arrivals": (lambda s, t: L.hourly_arrivals(read_table(s, t, "responses")), L.HOURLY_ARRIVALS_SQL),
    "salary_stats_by_role": (A.salary_stats_by_role_job, A.SALARY_STATS_BY_ROLE_SQL),
    "top_roles_per_country": (A.top_roles_per_country_job, A.TOP_ROLES_PER_COUNTRY_SQL),
    "top_languages_per_country": (A.top_languages_per_country_job, A.TOP_LANGUAGES_PER_COUNTRY_SQL),
    "language_counts": (A.language_counts_job, A.LANGUAGE_COUNTS_SQL),
    "worked_vs_desired": (A.worked_vs_desired_job, A.WORKED_VS_DESIRED_SQL),
    "multiselect_counts": (A.multiselect_counts_job, A.MULTISELECT_COUNTS_SQL),
    "answer_counts": (A.answer_counts_job, A.ANSWER_COUNTS_SQL),
    "non_answer_rates": (A.non_answer_rates_job, A.NON_ANSWER_RATES_SQL),
    "country_employment_crosstab": (A.country_employment_crosstab_job, A.COUNTRY_EMPLOYMENT_CROSSTAB_SQL),
    "choices_per_line": (A.choices_per_line_job, A.CHOICES_PER_LINE_SQL),
    "usd_pay_by_experience": (A.usd_pay_by_experience_job, A.USD_PAY_BY_EXPERIENCE_SQL),
    "usd_pay_by_company_size": (A.usd_pay_by_company_size_job, A.USD_PAY_BY_COMPANY_SIZE_SQL),
    "usd_pay_by_country": (A.usd_pay_by_country_job, A.USD_PAY_BY_COUNTRY_SQL),
    "currency_mix_by_country": (A.currency_mix_by_country_job, A.CURRENCY_MIX_BY_COUNTRY_SQL),
    "respondents_with_resubmissions": (A.respondents_with_resubmissions_job, A.RESPONDENTS_WITH_RESUBMISSIONS_SQL),
    "salary_parse_failures": (A.salary_parse_failures_job, A.SALARY_PARSE_FAILURES_SQL),
    "country_name_variants": (A.country_name_variants_job, A.COUNTRY_NAME_VARIANTS_SQL),
    "salary_rank_by_country": (A.salary_rank_by_country_job, A.SALARY_RANK_BY_COUNTRY_SQL),
    "salary_deciles_by_country": (A.salary_deciles_by_country_job, A.SALARY_DECILES_BY_COUNTRY_SQL),
    "salary_histogram": (A.salary_histogram_job, A.SALARY_HISTOGRAM_SQL),
    "country_skew_report": (A.country_skew_report_job, A.COUNTRY_SKEW_REPORT_SQL),
    "language_cooccurrence_matrix": (A.language_cooccurrence_matrix_job, A.LANGUAGE_COOCCURRENCE_MATRIX_SQL),
    "role_language_matrix": (A.role_language_matrix_job, A.ROLE_LANGUAGE_MATRIX_SQL),
    "approx_language_counts": (A.approx_language_counts_job, A.APPROX_LANGUAGE_COUNTS_SQL),
    "salary_by_currency": (A.salary_by_currency_job, A.SALARY_BY_CURRENCY_SQL),
    "load_survey_csv": (E.load_survey_csv_job, E.LOAD_SURVEY_CSV_SQL),
    "load_matrix_lines": (E.load_matrix_lines_job, E.LOAD_MATRIX_LINES_SQL),
    "sum_saved_products": (E.sum_saved_products_job, E.SUM_SAVED_PRODUCTS_SQL),
    "annual_salaries_usd": (P.annual_salaries_usd_job, P.ANNUAL_SALARIES_USD_SQL),
    "role_pay_premium": (P.role_pay_premium_job, P.ROLE_PAY_PREMIUM_SQL),
    "salary_outliers": (P.salary_outliers_job, P.SALARY_OUTLIERS_SQL),
    "public_release": (R.public_release_job, R.PUBLIC_RELEASE_SQL),
    "income_inequality": (G.income_inequality_job, G.INCOME_INEQUALITY_SQL),
    "adjusted_pay_gap": (G.adjusted_pay_gap_job, G.ADJUSTED_PAY_GAP_SQL),
    "question_associations": (Q.question_associations_job, Q.QUESTION_ASSOCIATIONS_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    job, query = CASES[name]
    df = job(spark, tables)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(tables), query, cols), label=f"{name}@{folder}")
