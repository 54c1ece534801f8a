-- Each occurrence of an id in a valid formula, with its sign.
with words as (
    select economy_id, series_id as name, string_split('+ ' || formula, ' ') as words
    from configured_formulas where is_valid
), places as (
    select *, unnest(range(1, len(words), 2)) as place from words
)
select economy_id, name, words[place + 1] as series_id, if(words[place] = '+', 1, -1) as weight from places
