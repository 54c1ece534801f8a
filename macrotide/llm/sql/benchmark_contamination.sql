-- Every window of every item against every position of every document. Assumes unique ids.
with docs as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from documents
), items as (
    select item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from benchmark
), windows as (
    select item_id, least(len(words), 13) as width,
        unnest([array_to_string(words[i:i + 12], ' ') for i in generate_series(1, greatest(len(words) - 12, 1))]) as gram
    from items
    where len(words) > 0
), positions as (
    select doc_id, width, unnest(generate_series(1, len(words) - width + 1)) as first_word,
        unnest([array_to_string(words[i:i + width - 1], ' ') for i in generate_series(1, len(words) - width + 1)]) as gram
    from docs join (select distinct width from windows) on width <= len(words)
), hits as (
    select doc_id, item_id, unnest(range(first_word, first_word + width)) as word
    from positions join windows using (width, gram)
), totals as (
    select doc_id, count(distinct word) as n_hit, count(distinct item_id) as n_items,
        array_to_string(list_sort(list(distinct item_id::varchar)), ',') as listed
    from hits
    group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(listed, '')) as items_sha256, coalesce(20 * totals.n_hit >= len(words), false) as contaminated
from docs left join totals using (doc_id)
