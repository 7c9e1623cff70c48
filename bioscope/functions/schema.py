"""Declared schemas of the release tables and of the five collections.

Each collection field carries its search role in ``StructField.metadata``:

* ``key``      the collection's document id,
* ``english``  free text analysed with the English analyzer,
* ``standard`` text analysed with the standard analyzer,
* ``keyword``  strings (or string lists) matched as whole values,
* ``value``    numbers, flags and dates.

Fields that the collection declarations do not name get the default role
``keyword`` and ``declared = False`` (:func:`dynamic_fields`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bioscope.functions.text import ENGLISH_STOP_WORDS

# ---------------------------------------------------------------------------
# Source tables of a release.

SOURCE_DDL = {
    "activities": (
        "activity_id bigint, molregno bigint, assay_id bigint, doc_id bigint, "
        "standard_relation string, standard_value double, standard_units string, "
        "standard_flag bigint, standard_type string, activity_comment string, "
        "data_validity_comment string, loaded_at timestamp"
    ),
    "assays": (
        "assay_id bigint, assay_type string, description string, assay_category string, "
        "tid bigint, confidence_score bigint, registry_id string, doc_id bigint, "
        "relationship_type string, assay_test_type string, assay_organism string, "
        "assay_strain string, assay_tissue string, assay_subcellular_fraction string"
    ),
    "assay_type": "assay_type string, assay_desc string",
    "relationship_type": "relationship_type string, relationship_desc string",
    "molecule_dictionary": (
        "molregno bigint, pref_name string, registry_id string, therapeutic_flag bigint, "
        "molecule_type string, chirality bigint, inorganic_flag bigint, polymer_flag bigint, "
        "indication_class string, structure_type string, usan_year bigint, "
        "availability_type bigint"
    ),
    "compound_properties": (
        "molregno bigint, acd_logd double, acd_logp double, acd_most_apka double, "
        "acd_most_bpka double, alogp double, aromatic_rings bigint, full_molformula string, "
        "full_mwt double, hba bigint, hba_lipinski bigint, hbd bigint, hbd_lipinski bigint, "
        "heavy_atoms bigint, molecular_species string, mw_freebase double, "
        "mw_monoisotopic double, num_alerts bigint, num_lipinski_ro5_violations bigint, "
        "num_ro5_violations bigint, psa double, qed_weighted double, ro3_pass string, "
        "rtb bigint"
    ),
    "drug_indication": (
        "drugind_id bigint, molregno bigint, max_phase_for_ind bigint, efo_id string, "
        "efo_term string, mesh_id string, mesh_heading string"
    ),
    "compound_records": (
        "record_id bigint, molregno bigint, doc_id bigint, src_id bigint, "
        "compound_key string, compound_name string"
    ),
    "docs": (
        "doc_id bigint, journal string, year bigint, volume string, issue string, "
        "first_page string, pubmed_id string, last_page string, doi string, "
        "registry_id string, title string, authors string, abstract string, doc_type string"
    ),
    "target_dictionary": (
        "tid bigint, pref_name string, organism string, registry_id string, "
        "target_type string, tax_id bigint"
    ),
    "target_components": "targcomp_id bigint, tid bigint, component_id bigint, homologue bigint",
    "component_synonyms": (
        "compsyn_id bigint, component_id bigint, component_synonym string, syn_type string"
    ),
    "component_sequences": "component_id bigint, accession string",
    "molecule_synonyms": "molsyn_id bigint, molregno bigint, syn_type string, synonyms string",
    "compound_structures": "molregno bigint, canonical_smiles string, description string, helm_notation string",
    "source": "src_id bigint, src_description string, src_short_name string",
}

SOURCE_TABLES = tuple(SOURCE_DDL)


def source_schema(table: str) -> T.StructType:
    """Declared schema of one release table."""
    return T._parse_datatype_string(SOURCE_DDL[table])


# ---------------------------------------------------------------------------
# Collections.

#: Collection name -> document id column.
COLLECTION_KEYS = {
    "activities": "activity_id",
    "assays": "assay_id",
    "molecules": "molregno",
    "papers": "doc_id",
    "target": "tid",
}

COLLECTIONS = tuple(COLLECTION_KEYS)

COLLECTION_DDL = {
    "activities": (
        "molregno bigint, assay_id bigint, activity_id bigint, doc_id bigint, "
        "standard_relation string, standard_value double, standard_units string, "
        "standard_flag bigint, standard_type string, activity_comment string, "
        "inactive boolean, data_validity_comment string"
    ),
    "assays": (
        "assay_id bigint, assay_type string, assay_desc string, description string, "
        "assay_category string, tid bigint, confidence_score bigint, registry_id string, "
        "doc_id bigint, relationship_type string, relationship_desc string, "
        "assay_test_type string, assay_organism string, assay_strain string, "
        "assay_tissue string, assay_subcellular_fraction string"
    ),
    "molecules": (
        "molregno bigint, pref_name string, registry_id string, therapeutic_flag bigint, "
        "molecule_type string, chirality bigint, inorganic_flag bigint, polymer_flag bigint, "
        "indication_class string, structure_type string, usan_year date, "
        "availability_type bigint, acd_logd double, acd_logp double, acd_most_apka double, "
        "acd_most_bpka double, alogp double, aromatic_rings bigint, full_molformula string, "
        "full_mwt double, hba bigint, hba_lipinski bigint, hbd bigint, hbd_lipinski bigint, "
        "heavy_atoms bigint, molecular_species string, mw_freebase double, "
        "mw_monoisotopic double, num_alerts bigint, num_lipinski_ro5_violations bigint, "
        "num_ro5_violations bigint, psa double, qed_weighted double, ro3_pass string, "
        "rtb bigint, max_phase_for_ind bigint, efo_id array<string>, efo_term array<string>, "
        "mesh_id array<string>, mesh_heading array<string>, compound_name array<string>, "
        "compound_doc_id array<bigint>, compound_src_id array<bigint>"
    ),
    "papers": (
        "doc_id bigint, journal string, year date, volume string, issue string, "
        "first_page string, pubmed_id string, last_page string, doi string, "
        "registry_id string, title string, authors string, abstract string, doc_type string"
    ),
    "target": (
        "tid bigint, pref_name string, organism string, registry_id string, "
        "target_type string, synonyms array<string>"
    ),
}

#: Fields analysed as text, per collection: field -> analyzer.
ANALYZED_FIELDS = {
    "activities": {"activity_comment": "english"},
    "assays": {"description": "english"},
    "molecules": {"ro3_pass": "standard"},
    "papers": {"title": "english", "abstract": "english"},
    "target": {},
}

#: Fields a build emits although no collection declaration names them.
UNDECLARED_FIELDS = {
    "activities": (),
    "assays": (
        "assay_test_type",
        "assay_strain",
        "assay_tissue",
        "assay_subcellular_fraction",
    ),
    "molecules": ("compound_src_id",),
    "papers": (),
    "target": (),
}

#: Role given to undeclared fields (the dynamic-template rule).
DEFAULT_ROLE = "keyword"

#: Analyzer settings exported beside each collection: the English analyzer is
#: standard tokenizer, possessive stemmer, lower case, ASCII folding and the
#: English stop list, with no stemming; the standard analyzer only lower-cases.
ANALYZER_SETTINGS = {
    "english": {
        "tokenizer": "standard",
        "filter": ["english_possessive_stemmer", "lowercase", "asciifolding", "english_stop"],
    },
    "standard": {"tokenizer": "standard", "filter": ["lowercase"]},
}

#: What the filters named above contain; those not listed take no settings.
FILTER_SETTINGS = {
    "english_possessive_stemmer": {"type": "stemmer", "language": "possessive_english"},
    "english_stop": {"type": "stop", "stopwords": ENGLISH_STOP_WORDS},
}


def _role(collection: str, field: T.StructField) -> str:
    if field.name == COLLECTION_KEYS[collection]:
        return "key"
    analyzer = ANALYZED_FIELDS[collection].get(field.name)
    if analyzer:
        return analyzer
    if field.name in UNDECLARED_FIELDS[collection]:
        return DEFAULT_ROLE
    dtype = field.dataType
    if isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    return "keyword" if isinstance(dtype, T.StringType) else "value"


def collection_schema(collection: str) -> T.StructType:
    """Declared schema of a collection, with ``role`` and ``declared`` metadata."""
    base = T._parse_datatype_string(COLLECTION_DDL[collection])
    fields = []
    for f in base.fields:
        meta = {
            "role": _role(collection, f),
            "declared": f.name not in UNDECLARED_FIELDS[collection],
        }
        analyzer = ANALYZED_FIELDS[collection].get(f.name)
        if analyzer:
            meta["analyzer"] = analyzer
        fields.append(T.StructField(f.name, f.dataType, True, meta))
    return T.StructType(fields)


def dynamic_fields(
    df: DataFrame, declared: T.StructType, default_role: str = DEFAULT_ROLE
) -> T.StructType:
    """Schema for ``df`` that keeps undeclared columns.

    Declared columns take the declared field (type and metadata); any other
    column keeps its own type and gets ``role = default_role`` for strings
    (``value`` otherwise) and ``declared = False``.
    """
    known = {f.name: f for f in declared.fields}
    out = []
    for f in df.schema.fields:
        if f.name in known:
            out.append(known[f.name])
            continue
        dtype = f.dataType.elementType if isinstance(f.dataType, T.ArrayType) else f.dataType
        role = default_role if isinstance(dtype, T.StringType) else "value"
        out.append(T.StructField(f.name, f.dataType, True, {"role": role, "declared": False}))
    return T.StructType(out)


def same_type(a: T.DataType, b: T.DataType) -> bool:
    """Type equality that ignores nullability of elements and fields."""
    return a.simpleString() == b.simpleString()


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``ValueError`` unless every declared column exists with its type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not same_type(have[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{what} does not match its declared schema: " + "; ".join(problems))


# ---------------------------------------------------------------------------
# Coercion with per-row error reporting.


def year_to_date(year: Column) -> Column:
    """1 January of a year number; NULL when NULL or outside 1..9999."""
    y = year.cast("bigint")
    return F.when(y.between(1, 9999), F.make_date(y.cast("int"), F.lit(1), F.lit(1)))


def _coerce(col: Column, source: T.DataType, target: T.DataType) -> Column:
    if same_type(source, target):
        return col
    if isinstance(target, T.DateType) and isinstance(
        source, (T.LongType, T.IntegerType, T.ShortType)
    ):
        return year_to_date(col)
    if isinstance(target, T.ArrayType) and isinstance(source, T.ArrayType):
        return F.transform(col, lambda x: _coerce(x, source.elementType, target.elementType))
    if isinstance(target, T.ArrayType):
        return F.when(col.isNotNull(), F.array(_coerce(col, source, target.elementType)))
    return col.try_cast(target)


def _failed(value: Column, coerced: Column, source: T.DataType, target: T.DataType) -> Column:
    """True when a non-null value (or list element) became NULL on coercion."""
    if isinstance(target, T.ArrayType) and isinstance(source, T.ArrayType):
        return F.coalesce(
            F.exists(
                F.arrays_zip(value.alias("v"), coerced.alias("c")),
                lambda z: z["v"].isNotNull() & z["c"].isNull(),
            ),
            F.lit(False),
        )
    return value.isNotNull() & coerced.isNull()


def apply_schema(df: DataFrame, schema: T.StructType, key: str | None = None) -> DataFrame:
    """Coerce ``df`` to ``schema`` and mark the rows that do not fit.

    Returns the declared columns (in declared order, with declared types and
    metadata) plus ``_errors``: an array of ``"field: reason"`` strings, empty
    for rows that load.  A value fails when it is non-null but converts to NULL
    (numbers that do not parse, years outside 1..9999, list elements of the
    wrong type); a NULL ``key`` fails too.  Missing declared columns load as
    NULL.  Conversion never throws, so one bad row cannot stop a job.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols, checks = [], []
    for f in schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata))
            continue
        src = F.col(f.name)
        coerced = _coerce(src, have[f.name], f.dataType)
        cols.append(coerced.alias(f.name, metadata=f.metadata))
        if not same_type(have[f.name], f.dataType):
            reason = (
                "out of range"
                if isinstance(f.dataType, T.DateType)
                else f"not a {f.dataType.simpleString()}"
            )
            checks.append(
                F.when(
                    _failed(src, coerced, have[f.name], f.dataType),
                    F.lit(f"{f.name}: {reason}"),
                )
            )
    if key is not None:
        checks.insert(0, F.when(F.col(key).isNull(), F.lit(f"{key}: null key")))
    errors = (
        F.filter(F.array(*checks), lambda e: e.isNotNull())
        if checks
        else F.array().cast("array<string>")
    )
    return df.select(*cols, errors.alias("_errors"))


def field_roles(collections: dict[str, T.StructType]) -> list[tuple]:
    """(collection, field, type, role, declared) for every collection field."""
    rows = []
    for name, schema in collections.items():
        for f in schema.fields:
            rows.append(
                (
                    name,
                    f.name,
                    f.dataType.simpleString(),
                    f.metadata.get("role", _role(name, f)),
                    bool(f.metadata.get("declared", True)),
                )
            )
    return rows
