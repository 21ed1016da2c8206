with lines as (
  select doc_id, unnest(string_split(coalesce(text, ''), chr(10))) as line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) as place
  from documents),
keyed as (
  select *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
  from lines),
frequent as (
  select key, max(doc_id) as home from keyed where length(key) >= 40
  group by key having count(distinct doc_id) >= 5)
select doc_id, count(*) as n_lines,
       count(*) filter (home is not null and home <> doc_id) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by place)
                       filter (home is null or home = doc_id), '')) as kept_sha256
from keyed left join frequent using (key)
group by doc_id
