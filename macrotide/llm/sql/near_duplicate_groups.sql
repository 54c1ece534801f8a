-- The exact Jaccard similarity of all pairs that share a shingle, and its transitive closure. Assumes unique ids.
with recursive docs as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents
), shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') for i in generate_series(1, greatest(len(words) - 4, 1))]) as shingle
    from docs
    where len(words) > 0
), sizes as (
    select doc_id, count(shingle) as n_shingles from docs left join shingles using (doc_id) group by doc_id
), sized as (
    select * from shingles join sizes using (doc_id)
), links as (
    select one.doc_id, other.doc_id as partner
    from sized one join sized other using (shingle)
    group by one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    having 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
), reach as (
    select doc_id, doc_id as reached from docs
    union
    select reach.doc_id, partner from reach join links on links.doc_id = reached
)
select doc_id, n_shingles, min(reached) as component_id, doc_id = min(reached) as kept
from reach join sizes using (doc_id)
group by doc_id, n_shingles
