"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

Each constant is a plain SQL query over the release tables, registered as
views under their table names.  The tests run both the Spark job and its SQL
twin on small releases and compare the results; the SQL is written the
straightforward way (join first, aggregate after) so that it is an
independent statement of each job's meaning, not a copy of its plan.
"""

from __future__ import annotations

from bioscope.functions.schema import COLLECTION_DDL, SOURCE_DDL
from bioscope.functions.text import (
    ENGLISH_STOP_WORDS,
    FOLD_EXPAND,
    FOLD_FROM,
    FOLD_TO,
    TOKEN_PATTERN,
)


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _fold(expr: str) -> str:
    out = f"translate({expr}, {_lit(FOLD_FROM)}, {_lit(FOLD_TO)})"
    for ch, rep in FOLD_EXPAND.items():
        out = f"replace({out}, {_lit(ch)}, {_lit(rep)})"
    return out


#: The SQL engine matches without backtracking, so it needs no possessive quantifiers.
TOKEN = _lit(TOKEN_PATTERN.replace("++", "+").replace("*+", "*"))
STOP = ", ".join(_lit(w) for w in ENGLISH_STOP_WORDS)
ENGLISH_TERM = _fold("lower(regexp_replace(tok, '[''’][sS]$', ''))")


def _terms(table: str, key: str, field: str, label: str | None = None) -> str:
    """Positioned English terms of one text field: (key, field, pos, term)."""
    lab = f"{_lit(label)} AS field, " if label else ""
    return f"""
    SELECT {key}, {lab}pos, term FROM (
      SELECT {key}, pos, {ENGLISH_TERM} AS term FROM (
        SELECT {key}, unnest(toks) AS tok, generate_subscripts(toks, 1) - 1 AS pos
        FROM (SELECT {key}, regexp_extract_all({field}, {TOKEN}, 0) AS toks
              FROM {table} WHERE {field} IS NOT NULL)
      )
    ) WHERE term NOT IN ({STOP})"""


LATEST_ACTIVITIES = """
  SELECT molregno, assay_id, activity_id, doc_id, standard_relation, standard_value,
         standard_units, standard_flag, standard_type, activity_comment,
         (lower(activity_comment) LIKE '%not active%' OR lower(activity_comment) LIKE '%inactive%')
           AS inactive,
         data_validity_comment, loaded_at
  FROM activities
  QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY loaded_at DESC,
          molregno DESC NULLS LAST, assay_id DESC NULLS LAST, doc_id DESC NULLS LAST,
          standard_relation DESC NULLS LAST, standard_value DESC NULLS LAST,
          standard_units DESC NULLS LAST, standard_flag DESC NULLS LAST,
          standard_type DESC NULLS LAST, activity_comment DESC NULLS LAST,
          inactive DESC NULLS LAST, data_validity_comment DESC NULLS LAST) = 1"""

BUILD_ASSAYS = """
  SELECT a.assay_id, a.assay_type, t.assay_desc, a.description, a.assay_category, a.tid,
         a.confidence_score, a.registry_id, a.doc_id, a.relationship_type, r.relationship_desc,
         a.assay_test_type, a.assay_organism, a.assay_strain, a.assay_tissue,
         a.assay_subcellular_fraction
  FROM assays a
  JOIN assay_type t ON a.assay_type = t.assay_type
  JOIN relationship_type r ON a.relationship_type = r.relationship_type"""

PROPERTY_COLUMNS = (
    "acd_logd, acd_logp, acd_most_apka, acd_most_bpka, alogp, aromatic_rings, full_molformula, "
    "full_mwt, hba, hba_lipinski, hbd, hbd_lipinski, heavy_atoms, molecular_species, "
    "mw_freebase, mw_monoisotopic, num_alerts, num_lipinski_ro5_violations, num_ro5_violations, "
    "psa, qed_weighted, ro3_pass, rtb"
)


def _set(col: str) -> str:
    return f"list_sort(list(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL))"


BUILD_MOLECULES = f"""
  SELECT m.molregno, m.pref_name, m.registry_id, m.therapeutic_flag, m.molecule_type,
         m.chirality, m.inorganic_flag, m.polymer_flag, m.indication_class, m.structure_type,
         CASE WHEN m.usan_year BETWEEN 1 AND 9999 THEN make_date(m.usan_year::INT, 1, 1) END
           AS usan_year,
         m.availability_type, {', '.join('p.' + c.strip() for c in PROPERTY_COLUMNS.split(','))},
         i.max_phase_for_ind, i.efo_id, i.efo_term, i.mesh_id, i.mesh_heading,
         r.compound_name, r.compound_doc_id, r.compound_src_id
  FROM molecule_dictionary m
  LEFT JOIN compound_properties p ON p.molregno = m.molregno
  LEFT JOIN (SELECT molregno, max(max_phase_for_ind) AS max_phase_for_ind,
                    {_set('efo_id')} AS efo_id, {_set('efo_term')} AS efo_term,
                    {_set('mesh_id')} AS mesh_id, {_set('mesh_heading')} AS mesh_heading
             FROM drug_indication GROUP BY molregno) i ON i.molregno = m.molregno
  LEFT JOIN (SELECT molregno, {_set('compound_name')} AS compound_name,
                    {_set('doc_id')} AS compound_doc_id, {_set('src_id')} AS compound_src_id
             FROM compound_records GROUP BY molregno) r ON r.molregno = m.molregno"""

BUILD_PAPERS = """
  SELECT doc_id, journal,
         CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year::INT, 1, 1) END AS year,
         volume, issue, first_page, pubmed_id, last_page, doi, registry_id, title, authors,
         abstract, doc_type
  FROM docs"""

BUILD_TARGETS = f"""
  SELECT t.tid, t.pref_name, t.organism, t.registry_id, t.target_type, s.synonyms
  FROM target_dictionary t
  LEFT JOIN (SELECT c.tid, {_set('y.component_synonym')} AS synonyms
             FROM target_components c JOIN component_synonyms y ON y.component_id = c.component_id
             GROUP BY c.tid) s ON s.tid = t.tid"""

BUILD_ACTIVITIES = """
  SELECT molregno, assay_id, activity_id, doc_id, standard_relation, standard_value,
         standard_units, standard_flag, standard_type, activity_comment,
         (lower(activity_comment) LIKE '%not active%' OR lower(activity_comment) LIKE '%inactive%')
           AS inactive,
         data_validity_comment
  FROM activities"""


def _top(values: str, col: str, k: int, rank_type: str = "INT") -> str:
    return f"""
  SELECT CAST(rank AS {rank_type}) AS rank, {col}, n FROM (
    SELECT {col}, n, row_number() OVER (ORDER BY n DESC, {col} ASC) AS rank FROM (
      SELECT {col}, count(*) AS n FROM ({values}) WHERE {col} IS NOT NULL GROUP BY {col}))
  WHERE rank <= {k} ORDER BY rank"""


def _page(source: str, where: str, order: str, offset: int, limit: int, cols: str) -> str:
    return f"""
  SELECT CAST(rank AS BIGINT) AS rank, {cols} FROM (
    SELECT *, row_number() OVER (ORDER BY {order}) AS rank FROM ({source}) WHERE {where})
  WHERE rank > {offset} AND rank <= {offset + limit} ORDER BY rank"""


def _cloud(table_sql: str, key: str, field: str, k: int = 50) -> str:
    terms = f"SELECT DISTINCT {key}, term FROM ({_terms('(' + table_sql + ')', key, field)})"
    return _top(terms, "term", k)


QUERIES: dict[str, str] = {
    "build_activities": BUILD_ACTIVITIES,
    "build_assays": BUILD_ASSAYS,
    "build_molecules": BUILD_MOLECULES,
    "build_papers": BUILD_PAPERS,
    "build_targets": BUILD_TARGETS,
    "stage_collection_jsonl": BUILD_PAPERS,
    "replace_collection": BUILD_TARGETS,
    "read_release_table": "SELECT record_id, molregno, doc_id, src_id, compound_key, compound_name FROM compound_records",
    "load_activities_latest": LATEST_ACTIVITIES,
    "upsert_activity_batch": LATEST_ACTIVITIES,
    "streaming_activity_upsert": LATEST_ACTIVITIES,
    "release_row_counts": f"""
  SELECT 'activities' AS collection, count(*)::BIGINT AS rows FROM activities
  UNION ALL SELECT 'assays', count(*) FROM ({BUILD_ASSAYS})
  UNION ALL SELECT 'molecules', count(*) FROM molecule_dictionary
  UNION ALL SELECT 'papers', count(*) FROM docs
  UNION ALL SELECT 'target', count(*) FROM target_dictionary""",
    "run_release": f"""
  SELECT 'activities' AS collection, count(*)::BIGINT AS extracted, count(*)::BIGINT AS loaded,
         0::BIGINT AS failed, count(DISTINCT activity_id)::BIGINT AS collection_rows FROM activities
  UNION ALL SELECT 'assays', count(*), count(*), 0, count(*) FROM ({BUILD_ASSAYS})
  UNION ALL SELECT 'molecules', count(*),
         count(*) FILTER (WHERE NOT (usan_year IS NOT NULL AND usan_year NOT BETWEEN 1 AND 9999)),
         count(*) FILTER (WHERE usan_year IS NOT NULL AND usan_year NOT BETWEEN 1 AND 9999),
         count(*) FILTER (WHERE NOT (usan_year IS NOT NULL AND usan_year NOT BETWEEN 1 AND 9999))
    FROM molecule_dictionary
  UNION ALL SELECT 'papers', count(*),
         count(*) FILTER (WHERE NOT (year IS NOT NULL AND year NOT BETWEEN 1 AND 9999)),
         count(*) FILTER (WHERE year IS NOT NULL AND year NOT BETWEEN 1 AND 9999),
         count(*) FILTER (WHERE NOT (year IS NOT NULL AND year NOT BETWEEN 1 AND 9999))
    FROM docs
  UNION ALL SELECT 'target', count(*), count(*), 0, count(*) FROM target_dictionary""",
    "tolerant_load_counts": """
  SELECT count(*) FILTER (WHERE NOT (usan_year IS NOT NULL AND usan_year NOT BETWEEN 1 AND 9999))::BIGINT AS success,
         count(*) FILTER (WHERE usan_year IS NOT NULL AND usan_year NOT BETWEEN 1 AND 9999)::BIGINT AS failed
  FROM molecule_dictionary""",
    "quarantine_invalid_papers": """
  SELECT doc_id, year, 'year out of range' AS reason FROM docs
  WHERE year IS NOT NULL AND year NOT BETWEEN 1 AND 9999""",
    "activity_duplicate_report": """
  SELECT activity_id, count(*)::BIGINT AS n_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM activities b WHERE b.activity_id = a.activity_id))::BIGINT AS n_versions,
         min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
         (count(DISTINCT standard_value) > 1
          OR (count(standard_value) > 0 AND count(standard_value) < count(*))) AS value_changed
  FROM activities a GROUP BY activity_id HAVING count(*) > 1""",
    "activity_table_page": _page(
        LATEST_ACTIVITIES,
        "standard_type = 'IC50'",
        "standard_value ASC NULLS LAST, activity_id ASC",
        0,
        100,
        "activity_id, molregno, assay_id, standard_relation, standard_value, standard_units, inactive",
    ),
    "activity_value_box_plot": f"""
  SELECT standard_type, standard_units, count(standard_value)::BIGINT AS n,
         min(standard_value) AS min, quantile_cont(standard_value, 0.25) AS q1,
         quantile_cont(standard_value, 0.5) AS median, quantile_cont(standard_value, 0.75) AS q3,
         max(standard_value) AS max
  FROM ({LATEST_ACTIVITIES})
  WHERE standard_type IS NOT NULL AND standard_units IS NOT NULL AND standard_value IS NOT NULL
  GROUP BY standard_type, standard_units""",
    "activity_wide_view": f"""
  SELECT a.activity_id, a.molregno, a.assay_id, a.doc_id, a.standard_type, a.standard_value,
         a.standard_units, a.inactive, s.assay_desc, s.confidence_score, s.tid,
         t.pref_name AS target_pref_name, t.organism, t.target_type, m.molecule_type,
         m.registry_id AS molecule_registry_id, d.journal,
         CASE WHEN d.year BETWEEN 1 AND 9999 THEN make_date(d.year::INT, 1, 1) END AS year
  FROM ({LATEST_ACTIVITIES}) a
  LEFT JOIN ({BUILD_ASSAYS}) s ON s.assay_id = a.assay_id
  LEFT JOIN target_dictionary t ON t.tid = s.tid
  LEFT JOIN molecule_dictionary m ON m.molregno = a.molregno
  LEFT JOIN docs d ON d.doc_id = a.doc_id""",
    "assay_activity_summary": f"""
  SELECT assay_id, count(*)::BIGINT AS n_activities, count(DISTINCT molregno)::BIGINT AS n_molecules,
         count(*) FILTER (WHERE inactive)::BIGINT AS n_inactive,
         quantile_cont(standard_value, 0.5) AS median_value
  FROM ({LATEST_ACTIVITIES}) GROUP BY assay_id""",
    "target_activity_summary": f"""
  SELECT s.tid, count(*)::BIGINT AS n_activities, count(DISTINCT a.assay_id)::BIGINT AS n_assays,
         count(DISTINCT a.molregno)::BIGINT AS n_molecules,
         count(*) FILTER (WHERE a.inactive)::BIGINT AS n_inactive
  FROM ({LATEST_ACTIVITIES}) a JOIN assays s ON s.assay_id = a.assay_id
  WHERE s.tid IS NOT NULL GROUP BY s.tid""",
    "molecule_activity_profile": f"""
  SELECT molregno, standard_type, count(*)::BIGINT AS n, count(standard_value)::BIGINT AS n_values,
         min(standard_value) AS min_value, quantile_cont(standard_value, 0.5) AS median_value,
         max(standard_value) AS max_value
  FROM ({LATEST_ACTIVITIES})
  WHERE molregno IS NOT NULL AND standard_type IS NOT NULL GROUP BY molregno, standard_type""",
    "assay_inactive_rates": f"""
  SELECT s.assay_desc, count(*)::BIGINT AS n_activities, count(a.inactive)::BIGINT AS n_commented,
         count(*) FILTER (WHERE a.inactive)::BIGINT AS n_inactive,
         CASE WHEN count(a.inactive) > 0
              THEN 100.0 * count(*) FILTER (WHERE a.inactive) / count(a.inactive) END AS inactive_pct
  FROM ({LATEST_ACTIVITIES}) a JOIN ({BUILD_ASSAYS}) s ON s.assay_id = a.assay_id
  GROUP BY s.assay_desc""",
    "molecule_target_pairs": f"""
  SELECT a.molregno, s.tid, count(*)::BIGINT AS n_activities,
         count(DISTINCT a.assay_id)::BIGINT AS n_assays,
         min(a.standard_value) FILTER (WHERE a.standard_type = 'IC50' AND a.standard_relation = '='
                                       AND a.standard_units = 'nM') AS best_nm
  FROM ({LATEST_ACTIVITIES}) a JOIN assays s ON s.assay_id = a.assay_id
  WHERE a.molregno IS NOT NULL AND s.tid IS NOT NULL GROUP BY a.molregno, s.tid""",
    "assay_organism_bubbles": _top(BUILD_ASSAYS, "assay_organism", 20),
    "assay_type_cloud": _top(BUILD_ASSAYS, "assay_desc", 1000000),
    "assay_score_percent_bars": f"""
  SELECT assay_type, assay_tissue, confidence_score, n,
         100.0 * n / sum(n) OVER (PARTITION BY assay_type, assay_tissue) AS pct
  FROM (SELECT assay_type, assay_tissue, confidence_score, count(*)::BIGINT AS n
        FROM ({BUILD_ASSAYS})
        WHERE assay_type IS NOT NULL AND assay_tissue IS NOT NULL AND confidence_score IS NOT NULL
        GROUP BY ALL)""",
    "assay_table_page": _page(
        BUILD_ASSAYS,
        "TRUE",
        "confidence_score DESC NULLS LAST, assay_id ASC",
        100,
        50,
        "assay_id, assay_desc, assay_organism, confidence_score, description",
    ),
    "compound_name_concat": """
  SELECT molregno, string_agg(compound_name, '|' ORDER BY compound_name) AS names
  FROM compound_records GROUP BY molregno""",
    "split_pipe_values": """
  SELECT record_id, compound_name, list_sort(list_distinct(string_split(compound_name, '|'))) AS pieces
  FROM compound_records""",
    "indication_molecule_counts": """
  SELECT mesh_heading, count(DISTINCT molregno)::BIGINT AS n_molecules,
         max(max_phase_for_ind) AS max_phase,
         count(DISTINCT molregno) FILTER (WHERE max_phase_for_ind = 4)::BIGINT AS n_phase4
  FROM drug_indication WHERE mesh_heading IS NOT NULL GROUP BY mesh_heading""",
    "molecule_type_indication_counts": """
  SELECT m.molecule_type, d.mesh_heading, count(DISTINCT m.molregno)::BIGINT AS n
  FROM molecule_dictionary m JOIN drug_indication d ON d.molregno = m.molregno
  WHERE m.molecule_type IS NOT NULL AND d.mesh_heading IS NOT NULL
  GROUP BY m.molecule_type, d.mesh_heading""",
    "molecule_type_indication_heatmap": f"""
  WITH m AS ({BUILD_MOLECULES}),
  y AS (SELECT molregno, molecule_type, unnest(mesh_heading) AS mesh_heading FROM m),
  tx AS (SELECT molecule_type FROM (SELECT molecule_type, count(*) n FROM m
         WHERE molecule_type IS NOT NULL GROUP BY 1) ORDER BY n DESC, molecule_type LIMIT 10),
  ty AS (SELECT mesh_heading FROM (SELECT mesh_heading, count(DISTINCT molregno) n FROM y
         WHERE mesh_heading IS NOT NULL GROUP BY 1) ORDER BY n DESC, mesh_heading LIMIT 20)
  SELECT molecule_type, mesh_heading, count(DISTINCT molregno)::BIGINT AS n FROM y
  WHERE molecule_type IN (SELECT * FROM tx) AND mesh_heading IN (SELECT * FROM ty)
  GROUP BY 1, 2""",
    "target_organism_type_heatmap": f"""
  WITH t AS ({BUILD_TARGETS}),
  tx AS (SELECT organism FROM (SELECT organism, count(*) n FROM t WHERE organism IS NOT NULL
         GROUP BY 1) ORDER BY n DESC, organism LIMIT 20),
  ty AS (SELECT target_type FROM (SELECT target_type, count(*) n FROM t WHERE target_type IS NOT NULL
         GROUP BY 1) ORDER BY n DESC, target_type LIMIT 10)
  SELECT organism, target_type, count(*)::BIGINT AS n FROM t
  WHERE organism IN (SELECT * FROM tx) AND target_type IN (SELECT * FROM ty) GROUP BY 1, 2""",
    "target_organism_bubbles": _top(BUILD_TARGETS, "organism", 20),
    "target_keyword_filter": f"SELECT * FROM ({BUILD_TARGETS}) WHERE organism IN ('Homo sapiens')",
    "target_table_page": _page(
        BUILD_TARGETS,
        "target_type = 'SINGLE PROTEIN'",
        "organism ASC NULLS LAST, pref_name ASC NULLS LAST, tid ASC",
        0,
        100,
        "tid, organism, pref_name, synonyms",
    ),
    "molecule_table_page": _page(
        BUILD_MOLECULES,
        "max_phase_for_ind IS NOT NULL",
        "max_phase_for_ind DESC, full_mwt ASC NULLS LAST, molregno ASC",
        0,
        100,
        "molregno, registry_id, molecule_type, max_phase_for_ind, full_mwt, mesh_heading",
    ),
    "paper_table_page": _page(
        BUILD_PAPERS,
        "doc_type = 'PUBLICATION'",
        "year DESC NULLS LAST, doc_id ASC",
        0,
        100,
        "doc_id, year, journal, title, authors",
    ),
    "papers_year_range": f"""
  SELECT doc_id, year, journal, title FROM ({BUILD_PAPERS})
  WHERE year BETWEEN DATE '2005-01-01' AND DATE '2010-12-31'""",
    "papers_per_year": f"""
  SELECT year, doc_type, count(*)::BIGINT AS n FROM ({BUILD_PAPERS})
  WHERE year IS NOT NULL GROUP BY 1, 2""",
    "molecules_with_potent_activity": f"""
  SELECT molregno, registry_id, molecule_type FROM molecule_dictionary
  WHERE molregno IN (SELECT molregno FROM ({LATEST_ACTIVITIES})
                     WHERE standard_type = 'IC50' AND standard_relation = '='
                       AND standard_units = 'nM' AND standard_value <= 100)""",
    "targets_of_molecule_type": f"""
  SELECT tid, pref_name, organism, target_type FROM target_dictionary
  WHERE tid IN (SELECT s.tid FROM ({BUILD_ASSAYS}) s
                JOIN ({LATEST_ACTIVITIES}) a ON a.assay_id = s.assay_id
                JOIN molecule_dictionary m ON m.molregno = a.molregno
                WHERE m.molecule_type = 'Protein')""",
    "papers_of_therapeutic_molecules": f"""
  SELECT doc_id, year, title FROM ({BUILD_PAPERS})
  WHERE doc_id IN (SELECT r.doc_id FROM compound_records r
                   JOIN molecule_dictionary m ON m.molregno = r.molregno
                   WHERE m.therapeutic_flag = 1)""",
    "paper_content_counts": f"""
  SELECT d.doc_id,
    (SELECT count(*) FROM ({LATEST_ACTIVITIES}) a WHERE a.doc_id = d.doc_id)::BIGINT AS n_activities,
    (SELECT count(*) FROM assays s WHERE s.doc_id = d.doc_id)::BIGINT AS n_assays,
    (SELECT count(DISTINCT record_id) FROM compound_records r WHERE r.doc_id = d.doc_id)::BIGINT AS n_records,
    (SELECT count(DISTINCT molregno) FROM compound_records r WHERE r.doc_id = d.doc_id)::BIGINT AS n_molecules
  FROM docs d""",
    "phase_indication_donut": f"""
  WITH m AS ({BUILD_MOLECULES}),
  p AS (SELECT max_phase_for_ind AS phase, count(*) AS phase_n,
               row_number() OVER (ORDER BY count(*) DESC, max_phase_for_ind) AS phase_rank
        FROM m WHERE max_phase_for_ind IS NOT NULL GROUP BY 1),
  c AS (SELECT m.max_phase_for_ind AS phase, h AS mesh_heading, count(DISTINCT m.molregno) AS n
        FROM m, unnest(m.mesh_heading) AS u(h) GROUP BY 1, 2),
  r AS (SELECT p.phase, p.phase_n, p.phase_rank, c.mesh_heading, c.n,
               row_number() OVER (PARTITION BY p.phase ORDER BY c.n DESC, c.mesh_heading) AS child_rank
        FROM p JOIN c ON c.phase = p.phase WHERE p.phase_rank <= 10)
  SELECT phase, phase_n::BIGINT AS phase_n, phase_rank::INT AS phase_rank, mesh_heading,
         n::BIGINT AS n, child_rank::INT AS child_rank
  FROM r WHERE child_rank <= 10""",
    "source_indication_donut": f"""
  WITH m AS ({BUILD_MOLECULES}),
  s AS (SELECT molregno, unnest(compound_src_id) AS src_id, mesh_heading FROM m),
  p AS (SELECT src_id, count(DISTINCT molregno) AS src_n,
               row_number() OVER (ORDER BY count(DISTINCT molregno) DESC, src_id) AS src_rank
        FROM s GROUP BY 1),
  c AS (SELECT s.src_id, h AS mesh_heading, count(DISTINCT s.molregno) AS n
        FROM s, unnest(s.mesh_heading) AS u(h) GROUP BY 1, 2),
  r AS (SELECT p.src_id, p.src_n, p.src_rank, c.mesh_heading, c.n,
               row_number() OVER (PARTITION BY p.src_id ORDER BY c.n DESC, c.mesh_heading) AS child_rank
        FROM p JOIN c ON c.src_id = p.src_id WHERE p.src_rank <= 10)
  SELECT src_id, src_n::BIGINT AS src_n, src_rank::INT AS src_rank, mesh_heading,
         n::BIGINT AS n, child_rank::INT AS child_rank
  FROM r WHERE child_rank <= 5""",
    "dangling_reference_report": "\n  UNION ALL ".join(
        f"""SELECT '{t}.{c}' AS reference, count(*)::BIGINT AS n_rows,
         count(*) FILTER (WHERE x.{c} IS NULL)::BIGINT AS n_null,
         count(*) FILTER (WHERE x.{c} IS NOT NULL AND x.{c} NOT IN
                          (SELECT {rc} FROM {rt} WHERE {rc} IS NOT NULL))::BIGINT AS n_dangling
  FROM {t} x"""
        for t, c, rt, rc in [
            ("activities", "molregno", "molecule_dictionary", "molregno"),
            ("drug_indication", "molregno", "molecule_dictionary", "molregno"),
            ("compound_records", "molregno", "molecule_dictionary", "molregno"),
            ("compound_properties", "molregno", "molecule_dictionary", "molregno"),
            ("activities", "assay_id", "assays", "assay_id"),
            ("activities", "doc_id", "docs", "doc_id"),
            ("assays", "doc_id", "docs", "doc_id"),
            ("compound_records", "doc_id", "docs", "doc_id"),
            ("assays", "tid", "target_dictionary", "tid"),
            ("target_components", "tid", "target_dictionary", "tid"),
            ("component_synonyms", "component_id", "target_components", "component_id"),
        ]
    ),
    "target_component_groups": """
  WITH RECURSIVE e AS (
    SELECT DISTINCT a.tid AS x, b.tid AS y FROM target_components a
    JOIN target_components b ON a.component_id = b.component_id
    WHERE a.tid IN (SELECT tid FROM target_dictionary) AND b.tid IN (SELECT tid FROM target_dictionary)),
  reach(x, y) AS (
    SELECT tid, tid FROM target_dictionary
    UNION SELECT r.x, e.y FROM reach r JOIN e ON e.x = r.y),
  g AS (SELECT x AS tid, min(y) AS group_id FROM reach GROUP BY x)
  SELECT tid, group_id, count(*) OVER (PARTITION BY group_id)::BIGINT AS group_size FROM g""",
    "streaming_daily_activity_counts": """
  SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_rows,
         count(DISTINCT activity_id)::BIGINT AS n_activities,
         count(*) FILTER (WHERE lower(activity_comment) LIKE '%not active%'
                            OR lower(activity_comment) LIKE '%inactive%')::BIGINT AS n_inactive
  FROM activities GROUP BY 1""",
    "english_terms_papers": _terms("docs", "doc_id", "title", "title")
    + "\n  UNION ALL"
    + _terms("docs", "doc_id", "abstract", "abstract"),
    "english_terms_assays": _terms("assays", "assay_id", "description"),
    "english_terms_activity_comments": _terms(f"({LATEST_ACTIVITIES})", "activity_id", "activity_comment"),
    "standard_terms_properties": f"""
  SELECT molregno, pos, lower(tok) AS term FROM (
    SELECT molregno, unnest(toks) AS tok, generate_subscripts(toks, 1) - 1 AS pos
    FROM (SELECT molregno, regexp_extract_all(ro3_pass, {TOKEN}, 0) AS toks
          FROM compound_properties WHERE ro3_pass IS NOT NULL))""",
    "paper_title_word_cloud": _cloud("SELECT * FROM docs", "doc_id", "title"),
    "paper_abstract_word_cloud": _cloud("SELECT * FROM docs", "doc_id", "abstract"),
    "assay_description_word_cloud": _cloud(BUILD_ASSAYS, "assay_id", "description"),
}


QUERIES["activity_label_variants"] = "\n  UNION ALL ".join(
    f"""SELECT '{f}' AS field, normal_form, list_sort(list(value)) AS variants,
         count(*)::BIGINT AS n_variants, sum(n)::BIGINT AS n_rows
  FROM (SELECT {f} AS value, lower(trim({f})) AS normal_form, count(*) AS n
        FROM activities WHERE {f} IS NOT NULL GROUP BY {f})
  GROUP BY normal_form HAVING count(*) > 1"""
    for f in ("standard_type", "standard_units")
)


QUERIES["activity_comment_word_cloud"] = _cloud(LATEST_ACTIVITIES, "activity_id", "activity_comment")
QUERIES["paper_journal_bubbles"] = _top(BUILD_PAPERS, "journal", 20)
QUERIES["assay_confidence_by_target_type"] = f"""
  SELECT target_type, confidence_score, n,
         100.0 * n / sum(n) OVER (PARTITION BY target_type) AS pct
  FROM (SELECT t.target_type, s.confidence_score, count(*)::BIGINT AS n
        FROM ({BUILD_ASSAYS}) s JOIN target_dictionary t ON t.tid = s.tid
        WHERE t.target_type IS NOT NULL AND s.confidence_score IS NOT NULL
        GROUP BY ALL)"""


QUERIES["molecule_weight_box_plot"] = f"""
  SELECT molecule_type, count(full_mwt)::BIGINT AS n, min(full_mwt) AS min,
         quantile_cont(full_mwt, 0.25) AS q1, quantile_cont(full_mwt, 0.5) AS median,
         quantile_cont(full_mwt, 0.75) AS q3, max(full_mwt) AS max
  FROM ({BUILD_MOLECULES})
  WHERE molecule_type IS NOT NULL AND full_mwt IS NOT NULL GROUP BY molecule_type"""
QUERIES["target_type_potency"] = f"""
  SELECT t.target_type, count(*)::BIGINT AS n_measurements,
         count(DISTINCT a.molregno)::BIGINT AS n_molecules,
         quantile_cont(a.standard_value, 0.5) AS median_nm
  FROM ({LATEST_ACTIVITIES}) a JOIN assays s ON s.assay_id = a.assay_id
  JOIN target_dictionary t ON t.tid = s.tid
  WHERE a.standard_type = 'IC50' AND a.standard_relation = '=' AND a.standard_units = 'nM'
    AND a.standard_value IS NOT NULL AND t.target_type IS NOT NULL
  GROUP BY t.target_type"""


def _match(query_terms: list[str], mode: str) -> str:
    terms = _terms("docs", "doc_id", "title") + "\n  UNION ALL" + _terms("docs", "doc_id", "abstract")
    wanted = ", ".join(_lit(t) for t in query_terms)
    if mode == "any":
        return f"SELECT DISTINCT doc_id FROM ({terms}) WHERE term IN ({wanted})"
    return (
        f"SELECT doc_id FROM ({terms}) WHERE term IN ({wanted}) "
        f"GROUP BY doc_id HAVING count(DISTINCT term) = {len(set(query_terms))}"
    )


# Query terms of the two default searches, after English analysis.
QUERIES["paper_text_match_any"] = _match(["selective", "kinase", "inhibitors"], "any")
QUERIES["paper_text_match_all"] = _match(["potent", "selective", "kinase"], "all")


# --- names, sources and evidence ----------------------------------------------

QUERIES["molecule_synonym_lists"] = f"""
  SELECT m.molregno, {_set('s.synonyms')} AS synonyms
  FROM molecule_dictionary m LEFT JOIN molecule_synonyms s ON s.molregno = m.molregno GROUP BY m.molregno"""
QUERIES["compound_source_names"] = f"""
  SELECT m.molregno, {_set('s.src_description')} AS compound_source_description, {_set('s.src_short_name')} AS src_short_name
  FROM molecule_dictionary m LEFT JOIN compound_records r ON r.molregno = m.molregno
  LEFT JOIN source s ON s.src_id = r.src_id GROUP BY m.molregno"""
QUERIES["molecule_structure_fields"] = """
  SELECT m.molregno, s.canonical_smiles, s.description, s.helm_notation
  FROM molecule_dictionary m LEFT JOIN compound_structures s ON s.molregno = m.molregno"""
QUERIES["target_accessions"] = f"""
  SELECT tid, accessions, accessions[1] AS accession, 'https://proteins.example.org/entry/' || url_encode(accessions[1]) AS link
  FROM (SELECT t.tid, {_set('s.accession')} AS accessions
        FROM target_dictionary t LEFT JOIN target_components c ON c.tid = t.tid
        LEFT JOIN component_sequences s ON s.component_id = c.component_id GROUP BY t.tid)"""
QUERIES["molecule_name_index"] = f"""
  SELECT name, molregno, {_set('origin')} AS origins, max(n) AS n_molecules FROM (
    SELECT *, (count(DISTINCT molregno) OVER (PARTITION BY name))::BIGINT AS n FROM (
      SELECT trim(lower(name), ' ') AS name, molregno, origin FROM (
        SELECT pref_name AS name, molregno, 'pref_name' AS origin FROM molecule_dictionary
        UNION ALL SELECT synonyms, molregno, 'synonyms' FROM molecule_synonyms
        UNION ALL SELECT compound_name, molregno, 'compound_name' FROM compound_records)
      WHERE molregno IN (SELECT molregno FROM molecule_dictionary)) WHERE name <> '')
  GROUP BY name, molregno"""

_NAME_TERMS = _terms(f"(SELECT DISTINCT name FROM ({QUERIES['molecule_name_index']}))", "name", "name")
_PAPER_TERMS = f"SELECT * FROM ({QUERIES['english_terms_papers']})"
QUERIES["paper_molecule_mentions"] = f"""
  WITH n AS (SELECT *, pos - min(pos) OVER (PARTITION BY name) AS at, count(*) OVER (PARTITION BY name) AS terms FROM ({_NAME_TERMS})),
  t AS ({_PAPER_TERMS}),
  found AS (SELECT t.doc_id, n.name, t.field, t.pos - n.at AS start FROM t JOIN n ON n.term = t.term
            GROUP BY ALL HAVING count(*) = max(n.terms))
  SELECT doc_id, name, count(*)::BIGINT AS n_mentions, any_value(m.n_molecules) AS n_molecules,
         CASE WHEN any_value(m.n_molecules) = 1 THEN any_value(m.molregno) END AS molregno
  FROM found JOIN (SELECT name, max(n_molecules) AS n_molecules, min(molregno) AS molregno
                   FROM ({QUERIES['molecule_name_index']}) GROUP BY name) m USING (name) GROUP BY doc_id, name"""
QUERIES["paper_phrase_match"] = f"""
  WITH q AS (SELECT * FROM (VALUES ('inhibition', 0), ('activity', 2)) q(term, place)), t AS ({_PAPER_TERMS})
  SELECT DISTINCT doc_id FROM (SELECT t.doc_id, t.field, t.pos - q.place AS start FROM t JOIN q ON q.term = t.term
                               GROUP BY ALL HAVING count(*) = 2)"""

POTENT = f"""
  SELECT a.molregno, s.tid, a.standard_value
  FROM ({LATEST_ACTIVITIES}) a JOIN assays s ON s.assay_id = a.assay_id
  WHERE a.standard_type = 'IC50' AND a.standard_relation = '=' AND a.standard_units = 'nM'
    AND a.standard_value <= 100 AND a.molregno IS NOT NULL AND s.tid IS NOT NULL"""
QUERIES["indication_target_evidence"] = f"""
  SELECT i.mesh_heading, p.tid, count(DISTINCT p.molregno)::BIGINT AS n_molecules,
         max(i.max_phase_for_ind) AS max_phase, min(p.standard_value) AS best_nm
  FROM drug_indication i JOIN ({POTENT}) p ON p.molregno = i.molregno
  WHERE i.mesh_heading IS NOT NULL GROUP BY i.mesh_heading, p.tid"""
QUERIES["targets_sharing_molecules"] = f"""
  WITH p AS (SELECT DISTINCT molregno, tid FROM ({POTENT})), c AS (SELECT tid, count(*) AS n FROM p GROUP BY tid)
  SELECT a.tid AS tid_a, b.tid AS tid_b, max(x.n) AS n_a, max(y.n) AS n_b, count(*) AS n_shared,
         count(*) / (max(x.n) + max(y.n) - count(*)) AS overlap
  FROM p a JOIN p b ON a.molregno = b.molregno AND a.tid < b.tid
  JOIN c x ON x.tid = a.tid JOIN c y ON y.tid = b.tid GROUP BY a.tid, b.tid"""

# --- changes and profiles -----------------------------------------------------

_CHANGING = sorted(part.split()[0] for part in SOURCE_DDL["activities"].split(", ") if part.split()[0] not in ("activity_id", "loaded_at"))


def _version(date: str) -> str:
    """Activity, delivery time, field and sorted set of values (as text) of the latest deliveries before ``date``."""
    texts = ", ".join(
        f"{{'field': '{c}', 'value': coalesce('=' || {f'({c} + 0.0)' if c == 'standard_value' else c}::VARCHAR, '')}}" for c in _CHANGING)
    return f"""
    SELECT activity_id, loaded_at, e.field AS field, list_sort(list(DISTINCT e.value)) AS vals
    FROM (SELECT activity_id, loaded_at, unnest([{texts}]) AS e FROM activities WHERE loaded_at < TIMESTAMP '{date}'
          QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY activity_id))
    GROUP BY ALL"""


QUERIES["activity_release_changes"] = f"""
  SELECT n.activity_id, CASE WHEN max(o.loaded_at) IS NULL THEN 'added' ELSE 'corrected' END AS change,
         list_sort(list(n.field) FILTER (WHERE o.vals <> n.vals)) AS changed_fields,
         max(o.loaded_at) AS old_loaded_at, max(n.loaded_at) AS new_loaded_at
  FROM ({_version('2016-01-01')}) n LEFT JOIN ({_version('2015-01-01')}) o ON o.activity_id = n.activity_id AND o.field = n.field
  GROUP BY n.activity_id HAVING max(o.loaded_at) IS NULL OR count(*) FILTER (WHERE o.vals <> n.vals) > 0"""


def _profile(collection: str, build: str) -> str:
    parts = []
    for field, kind in (part.split(" ", 1) for part in COLLECTION_DDL[collection].split(", ")):
        distinct = (f"(SELECT count(DISTINCT x) FROM (SELECT unnest({field}) AS x FROM ({build})))" if kind.startswith("array")
                    else f"count(DISTINCT {field})")
        parts.append(f"SELECT '{collection}' AS collection, '{field}' AS field, count(*) AS n_rows, count({field}) AS n_filled, "
                     f"{distinct} AS n_distinct FROM ({build})")
    return "\n  UNION ALL ".join(parts)


QUERIES["collection_field_profile"] = "\n  UNION ALL ".join(
    _profile(name, QUERIES[build]) for name, build in (
        ("activities", "build_activities"), ("assays", "build_assays"), ("molecules", "build_molecules"),
        ("papers", "build_papers"), ("target", "build_targets")))
QUERIES["refresh_dashboards"] = "\n  UNION ALL ".join(
    f"SELECT '{dashboard}' AS dashboard, '{chart}' AS chart, count(*) AS rows, coalesce(sum(n), 0)::BIGINT AS total_n FROM ({QUERIES[chart]})"
    for dashboard, charts in (
        ("targets", "target_organism_type_heatmap target_organism_bubbles"),
        ("molecules", "molecule_type_indication_heatmap phase_indication_donut source_indication_donut"),
        ("papers", "paper_title_word_cloud paper_abstract_word_cloud"),
        ("assays", "assay_score_percent_bars assay_organism_bubbles assay_description_word_cloud assay_type_cloud"),
        ("activities", "activity_value_box_plot"),
    ) for chart in charts.split())


def all_queries() -> dict[str, str]:
    return dict(QUERIES)

QUERIES["activity_deep_page"] = _page(
    LATEST_ACTIVITIES, "true", "standard_value ASC NULLS LAST, activity_id ASC", 10_000, 100,
    "activity_id, molregno, assay_id, standard_type, standard_relation, standard_value, standard_units, inactive")
QUERIES["assays_by_filters"] = f"""
  SELECT assay_id, assay_organism, assay_desc, confidence_score FROM ({BUILD_ASSAYS})
  WHERE assay_organism = 'Homo sapiens' AND confidence_score BETWEEN 7 AND 8"""
QUERIES["consensus_potency"] = f"""
  SELECT molregno, tid, measure, count(*)::BIGINT AS n_values, count(DISTINCT assay_id)::BIGINT AS n_assays, min(nm) AS min_nm,
         median(nm) AS median_nm, max(nm) AS max_nm, max(nm) / min(nm) AS fold
  FROM (SELECT a.molregno, s.tid, a.assay_id, m.measure, a.standard_value * u.nm AS nm
        FROM ({LATEST_ACTIVITIES}) a JOIN assays s ON s.assay_id = a.assay_id
        JOIN (VALUES ('IC50'), ('Ki'), ('EC50'), ('Kd')) m(measure) ON lower(m.measure) = lower(trim(a.standard_type, ' '))
        JOIN (VALUES ('nM', 1.0::DOUBLE), ('nmol/L', 1.0::DOUBLE), ('uM', 1000.0::DOUBLE)) u(unit, nm) ON u.unit = trim(a.standard_units, ' ')
        WHERE a.molregno IS NOT NULL AND s.tid IS NOT NULL AND a.standard_relation = '=' AND a.standard_value > 0 AND isfinite(a.standard_value))
  GROUP BY molregno, tid, measure"""
QUERIES["target_lead_shortlist"] = f"""
  WITH p AS (SELECT molregno, tid, median_nm FROM ({QUERIES['consensus_potency']}) WHERE measure = 'IC50'),
  leads AS (SELECT p.*, row_number() OVER (PARTITION BY tid ORDER BY round(ln(median_nm) * 1e8), molregno) AS rank
            FROM p WHERE median_nm <= 100.0000001 AND molregno IN (SELECT molregno FROM compound_properties WHERE num_ro5_violations = 0))
  SELECT l.tid, l.rank::INTEGER AS rank, l.molregno, l.median_nm, count(o.tid)::BIGINT AS n_other_targets, min(o.median_nm) / any_value(l.median_nm) AS selectivity
  FROM leads l LEFT JOIN p o ON o.molregno = l.molregno AND o.tid <> l.tid WHERE l.rank <= 10
  GROUP BY l.tid, l.rank, l.molregno, l.median_nm"""
