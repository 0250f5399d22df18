"""Every report with a SQL restatement, on the mid-size tables and on the odd tables
(NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from cnpjlake.plans import companies, establishments, quality
from tests.conftest import data_dir, scale_dir
from cnpjlake.sources import registry
from tests.oracle import assert_same_rows

REPORTS = [
    (establishments, name) for name in (
        "establishments_per_company", "status_reason_counts", "establishments_by_activity",
        "closures_by_month", "cohort_survival", "openings_by_month", "secondary_activities_exploded",
        "activity_cooccurrence_top", "head_office_consistency", "orphan_establishments",
        "companies_without_establishments", "contact_quality_by_uf", "email_domain_counts",
        "cnpj_check_digits", "establishment_status_changes")
] + [
    (companies, name) for name in (
        "capital_by_legal_form", "company_size_changes", 
        "partner_counts_per_company", "top_partners_by_companies", "partner_entries_by_year",
        "foreign_partners_by_country", "simples_mei_status_counts",
        "simples_active_on_date", "mei_exclusions_by_month")
] + [
    (quality, name) for name in (
        "validate_registry_inputs", "duplicate_rows_report", "join_lookup_coverage", "fact_coverage_by_load",
        "lookup_key_multiplicity", "municipality_code_gaps", "municipality_uf_mismatch",
        "registry_date_validity", "load_file_breakdown", "activity_code_coverage")
]


def _roots():
    roots = [scale_dir("sf0.01")]
    odd = os.path.join(data_dir(), "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


@pytest.mark.parametrize("root", _roots(), ids=os.path.basename)
@pytest.mark.parametrize("module, name", REPORTS, ids=[n for _, n in REPORTS])
def test_report_matches_sql(spark, root, module, name):
    assert_same_rows(getattr(module, name)(spark, root), root, getattr(module, name.upper() + "_SQL"))


def test_tables_can_be_queried_by_name(spark, small_root):
    sql = "SELECT UF, count(*) AS n FROM estabelecimentos JOIN municipios ON COD = MUNICIPIO GROUP BY UF"
    registry.register_views(registry.read_tables(spark, small_root, ["estabelecimentos", "municipios"]))
    assert_same_rows(spark.sql(sql), small_root, sql)
