-- The accepted records keyed by topic position, to be scored.
to_score AS (
    SELECT struct_pack(p := kpartition, o := koffset) AS k, text FROM accepted_records
)
