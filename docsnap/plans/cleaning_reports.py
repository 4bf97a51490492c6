"""Cleaning rules applied to the distinct values of staged rows.

Each job shows how one rule rewrites the values found in the staged
spreadsheet rows, so a rule change can be reviewed value by value before a
load.  Rules come from the ``name_words``, ``city_rules`` and
``specialty_rules`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsnap.functions import rules
from docsnap.operators import cleaning
from docsnap.session import scratch_folder
from docsnap.sources.tables import listing_history, staged_rows

UNIFIED_SNAPSHOT_TS = "2026-01-05 12:00:00"


def civility_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Civility title at the start of each distinct staged full name, when it
    is a listed form.
    """
    return cleaning.civilities(staged_rows(spark, data_dir), rules.load_name_words(spark, data_dir))


CIVILITY_TITLES_SQL = """
select full_name,
       case when list_contains((select list(word) from name_words where word_kind = 'civility'),
                               (regexp_split_to_array(trim(full_name), '\\s+'))[1])
            then (regexp_split_to_array(trim(full_name), '\\s+'))[1] else '' end as civility
from (select distinct full_name from staged_rows where full_name is not null) t
"""


def cleaned_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct staged full name with the person's name isolated from
    titles, establishment words and noise.
    """
    return cleaning.clean_names(staged_rows(spark, data_dir), rules.load_name_words(spark, data_dir))


def entity_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct staged full name labelled practitioner ('Medecin'),
    establishment or unknown.
    """
    return cleaning.entity_types(staged_rows(spark, data_dir), rules.load_name_words(spark, data_dir))


def split_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct staged full name split into first and last name (particles
    and compound given names honoured).
    """
    return cleaning.split_names(staged_rows(spark, data_dir), rules.load_name_words(spark, data_dir))


def tidied_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct staged first or last name title-cased, hyphens as spaces,
    adjacent repeats collapsed.
    """
    return cleaning.tidy_names(staged_rows(spark, data_dir))


def scrubbed_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of id, status, civility and email with cells holding
    only a null token blanked.
    """
    return cleaning.scrub_null_tokens(staged_rows(spark, data_dir), rules.load_name_words(spark, data_dir))


SCRUBBED_NULL_TOKENS_SQL = """
with v as (select distinct c as "column", val as value from (
  select 'practitioner_id' as c, practitioner_id as val from staged_rows
  union all select 'status_text', status_text from staged_rows
  union all select 'civility', civility from staged_rows
  union all select 'email', email from staged_rows) t where val is not null)
select "column", value,
       case when lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) in
                 (select lower(word) from name_words where word_kind = 'null_token')
            then '' else value end as scrubbed
from v
"""


def stripped_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct full names and ids without Arabic script and angle brackets
    (ids also without hyphens).
    """
    return cleaning.strip_characters(staged_rows(spark, data_dir))


STRIPPED_CHARACTERS_SQL = """
with v as (select distinct c as "column", val as value from (
  select 'full_name' as c, full_name as val from staged_rows
  union all select 'practitioner_id', practitioner_id from staged_rows) t where val is not null)
select "column", value,
       case when "column" = 'practitioner_id'
            then regexp_replace(value, '[\\x{0600}-\\x{06FF}\\x{0750}-\\x{077F}\\x{08A0}-\\x{08FF}<>-]', '', 'g')
            else regexp_replace(value, '[\\x{0600}-\\x{06FF}\\x{0750}-\\x{077F}\\x{08A0}-\\x{08FF}<>]', '', 'g')
       end as stripped
from v
"""


def trailing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged profile URLs with the practitioner id taken from their
    last dash-separated token.
    """
    return cleaning.trailing_ids(staged_rows(spark, data_dir))


TRAILING_IDS_SQL = """
select profile_url,
       regexp_extract(regexp_extract(regexp_replace(profile_url, '[/-]+$', ''), '[^/]*$'), '[^-]*$')
         as trailing_id
from (select distinct profile_url from staged_rows where profile_url is not null) t
"""


def recoded_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row with its status recoded to Actif, Passif or Fictif
    (Docdialy sheets) or trimmed.
    """
    return cleaning.recode_status(staged_rows(spark, data_dir))


RECODED_STATUSES_SQL = """
select sheet, page_no, pos, practitioner_id, status_text,
       case when starts_with(sheet, 'docdialy') then
              case when trim(status_text) in ('Réel Actif', 'Actif') then 'Actif'
                   when trim(status_text) in ('Réel Passif', 'Passif') then 'Passif'
                   else 'Fictif' end
            else coalesce(trim(status_text), '') end as status
from staged_rows
"""


def address_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged addresses with the first city of the ordered detection
    list they contain.
    """
    return cleaning.detect_cities(staged_rows(spark, data_dir), rules.load_city_rules(spark, data_dir))


ADDRESS_CITIES_SQL = """
with a as (select distinct address from staged_rows where address is not null),
m as (select a.address, r.value, r.priority from a join city_rules r
      on r.rule_kind = 'detect' and contains(lower(a.address), lower(r.pattern)))
select a.address, coalesce(arg_min(m.value, m.priority), '') as city
from a left join m on a.address = m.address group by a.address
"""


def specialty_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged specialty texts mapped to categories by ordered keyword
    rules.
    """
    return cleaning.classify_specialties(staged_rows(spark, data_dir), rules.load_specialty_rules(spark, data_dir))


def city_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged city texts with the telephone country prefix chosen by
    ordered keyword rules.
    """
    return cleaning.dial_prefixes(staged_rows(spark, data_dir), rules.load_city_rules(spark, data_dir))


CITY_PREFIXES_SQL = """
with c as (select distinct city_text from staged_rows),
m as (select c.city_text, r.value, r.priority from c join city_rules r
      on r.rule_kind = 'prefix' and contains(lower(c.city_text), r.pattern))
select c.city_text, coalesce(arg_min(m.value, m.priority), '+212') as prefix
from c left join m on c.city_text is not distinct from m.city_text group by c.city_text
"""


def normalized_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged city texts normalised: title case, null tokens blanked,
    misspellings replaced.
    """
    return cleaning.normalize_cities(staged_rows(spark, data_dir), rules.load_city_rules(spark, data_dir))


def normalized_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged (phone, city) pairs with every number found and given
    its country prefix.
    """
    return cleaning.normalize_phones(staged_rows(spark, data_dir), rules.load_city_rules(spark, data_dir))


def normalized_single_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct Docdialy phone cells repaired as one number with the Moroccan
    prefix.
    """
    return cleaning.normalize_single_phones(staged_rows(spark, data_dir))


def normalized_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged language lists rendered as text, the Arabic word for
    Arabic shown as 'Arabe'.
    """
    return cleaning.normalize_languages(staged_rows(spark, data_dir))


NORMALIZED_LANGUAGES_SQL = """
select languages, replace(array_to_string(languages, ', '), 'عربي', 'Arabe') as text
from (select distinct languages from staged_rows where languages is not null) t
"""


def normalized_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (platform, gender text) pairs normalised the way each platform
    needs.
    """
    return cleaning.normalize_genders(staged_rows(spark, data_dir))


NORMALIZED_GENDERS_SQL = """
with g as (select distinct split_part(sheet, '_raw_', 1) as platform, gender_text
           from staged_rows where gender_text is not null)
select platform, gender_text,
       case platform
         when 'docdialy' then case lower(trim(gender_text)) when 'male' then 'Homme'
                                   when 'female' then 'Femme' else '' end
         when 'nabady' then upper(left(trim(gender_text), 1)) || lower(substr(trim(gender_text), 2))
         else trim(gender_text) end as gender
from g
"""


def parsed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged date texts parsed to wall-clock timestamps (offsets
    dropped, bad text null).
    """
    return cleaning.parse_timestamps(staged_rows(spark, data_dir))


def loadable_staged_rows(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Staged rows with a usable practitioner id.  The others are added, with
    the reason, to the Parquet folder ``quarantine`` (by default a new one under
    the checkpoint root)."""
    kept, rejected = cleaning.split_loadable(staged_rows(spark, data_dir))
    rejected.write.mode("append").parquet(quarantine or scratch_folder(spark, "quarantine"))
    return kept


LOADABLE_STAGED_ROWS_SQL = """
select * from staged_rows
where practitioner_id is not null and regexp_replace(practitioner_id, '^\\s+|\\s+$', '', 'g') <> ''
"""


def load_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows a load keeps: every row on a platform's first load, engaged
    rows afterwards.
    """
    return cleaning.select_load_scope(staged_rows(spark, data_dir), listing_history(spark, data_dir))


LOAD_SCOPE_SQL = """
with s as (select sheet, page_no, pos, practitioner_id,
                  case trim(status_text) when 'Réel Actif' then 'Actif'
                       when 'Réel Passif' then 'Passif' else trim(status_text) end as status,
                  lower(split_part(sheet, '_raw_', 1)) as p
           from staged_rows),
seen as (select distinct lower(platform.label) as p from listing_history)
select sheet, page_no, pos, practitioner_id, status from s
where s.p not in (select p from seen where p is not null) or status in ('Actif', 'Passif')
"""


def unified_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows of all platforms conformed to the sixteen stored columns,
    stamped with the run time.
    """
    return cleaning.unify_schema(staged_rows(spark, data_dir), UNIFIED_SNAPSHOT_TS)


def stop_token_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged full names without the stop tokens 'dr', 'docteur' and
    '.'.
    """
    return cleaning.stop_token_names(staged_rows(spark, data_dir))


STOP_TOKEN_NAMES_SQL = """
select full_name,
       array_to_string(list_filter(regexp_split_to_array(regexp_replace(full_name, '^\\s+|\\s+$', '', 'g'), '\\s+'),
                                   lambda w: w <> '' and lower(w) not in ('dr', 'docteur', '.')), ' ') as name
from (select distinct full_name from staged_rows where full_name is not null) t
"""


_ISO_SQL = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?$"


def _iso_sql(expr: str) -> str:
    date = f"regexp_extract({expr}, '{_ISO_SQL}', 1)"
    time = f"regexp_extract({expr}, '{_ISO_SQL}', 2)"
    return (f"case when regexp_matches({expr}, '{_ISO_SQL}') then try_cast({date} || ' ' || "
            f"case when {time} = '' then '00:00:00' else {time} end as timestamp) end")


PARSED_TIMESTAMPS_SQL = f"""
select "column", value, {_iso_sql("value")} as ts
from (select distinct c as "column", v as value from (
        select 'birth_date_text' as c, birth_date_text as v from staged_rows
        union all select 'last_login_text', last_login_text from staged_rows) t
      where v is not null) d
"""

NORMALIZED_SINGLE_PHONES_SQL = """
with v as (select distinct phone_text from staged_rows
           where starts_with(sheet, 'docdialy') and phone_text is not null),
a as (select phone_text,
             regexp_replace(regexp_replace(regexp_replace(phone_text, '^\\s+|\\s+$', '', 'g'),
                                           '\\.0$', ''), '[\\x{202C} \\-]', '', 'g') as t
      from v),
b as (select phone_text,
             case when starts_with(t, '212') then '+' || t
                  when starts_with(t, '0') then '+212' || substr(t, 2)
                  when length(t) = 9 and regexp_matches(t, '^[567]') then '+212' || t
                  else t end as p
      from a)
select phone_text, case when p in ('+212', '') then '' else p end as phone from b
"""

UNIFIED_STAGED_ROWS_SQL = f"""
select coalesce(practitioner_id, '') as practitioner_id, coalesce(status_text, '') as status,
       coalesce(first_name, '') as first_name, coalesce(last_name, '') as last_name,
       coalesce(gender_text, '') as gender, coalesce(specialty_text, '') as specialty,
       coalesce(city_text, '') as city, {_iso_sql("birth_date_text")} as birth_date,
       coalesce(phone_text, '') as phone, coalesce(whatsapp_text, '') as whatsapp,
       coalesce(landline_text, '') as landline, coalesce(email, '') as email,
       case when split_part(sheet, '_raw_', 1) = 'nabady' then 45 end::int as activity_window_days,
       {_iso_sql("last_login_text")} as last_login,
       timestamp '2026-01-05 12:00:00' as snapshot_ts,
       upper(left(split_part(sheet, '_raw_', 1), 1)) || substr(split_part(sheet, '_raw_', 1), 2) as platform
from staged_rows
"""


# Python's title case in SQL: runs of cased characters, first one upper.
_CASED_SQL = r"\p{Lu}\p{Ll}\p{Lt}"
_TITLE_SQL = (f"array_to_string(list_transform(regexp_extract_all(x, '([{_CASED_SQL}]+|[^{_CASED_SQL}]+)'), "
              f"lambda r: case when regexp_matches(r, '^[{_CASED_SQL}]') then upper(r[1]) || lower(r[2:]) "
              f"else r end), '')")

SPECIALTY_CATEGORIES_SQL = f"""
with t as (select distinct specialty_text from staged_rows where specialty_text is not null),
f as (select specialty_text,
             lower(regexp_replace(split_part(specialty_text, ',', 1), '^\\s+|\\s+$', '', 'g')) as x from t),
m as (select f.specialty_text, arg_min(r.category, r.priority) as category
      from f join specialty_rules r on contains(f.x, r.keyword) group by f.specialty_text)
select f.specialty_text,
       case when f.x in ('', 'nan', 'none') then '' else coalesce(m.category, {_TITLE_SQL}) end as category
from f left join m on m.specialty_text = f.specialty_text
"""

NORMALIZED_CITIES_SQL = f"""
with recursive
a as (select row_number() over (order by priority, pattern) as i, pattern, value
      from (select distinct priority, pattern, value from city_rules where rule_kind = 'alias') d),
t as (select distinct city_text from staged_rows where city_text is not null),
b as (select city_text, regexp_replace(city_text, '^\\s+|\\s+$', '', 'g') as x from t),
s(city_text, i, out) as (
  select city_text, 0::bigint, {_TITLE_SQL} from b
  union all
  select s.city_text, s.i + 1, regexp_replace(s.out, '\\b' || a.pattern || '\\b', a.value, 'g')
  from s join a on a.i = s.i + 1)
select b.city_text, case when lower(b.x) in ('nan', 'none') then '' else s.out end as city
from b join s on s.city_text = b.city_text and s.i = (select coalesce(max(i), 0) from a)
"""

TIDIED_NAMES_SQL = f"""
with v as (select distinct value as x from (select first_name as value from staged_rows
                                            union all select last_name from staged_rows) t
           where value is not null),
w as (select x as value,
             list_filter(regexp_split_to_array(replace(regexp_replace({_TITLE_SQL}, '^\\s+|\\s+$', '', 'g'),
                                                       '-', ' '), '\\s+'), lambda z: z <> '') as words
      from v)
select value, array_to_string(list_filter(words, lambda z, i: i = 1 or z <> words[i - 1]), ' ') as tidy
from w
"""

SPLIT_NAMES_SQL = f"""
with words as (
  select (select list(lower(word)) from name_words where word_kind = 'particle') as particles,
         (select list(lower(word)) from name_words
           where word_kind = 'compound' and len(string_split(word, ' ')) = 2) as comp2,
         (select list(lower(word)) from name_words
           where word_kind = 'compound' and len(string_split(word, ' ')) = 3) as comp3),
v as (select distinct full_name from staged_rows where full_name is not null),
s as (select full_name, regexp_replace(full_name, '^\\s+|\\s+$', '', 'g') as st from v),
t as (select full_name, st, replace(st, '.', '') as x from s),
k as (select full_name, st,
             list_filter(regexp_split_to_array({_TITLE_SQL}, '\\s+'), lambda z: z <> '') as toks from t),
p as (select k.*, len(toks) as n,
             case when len(toks) >= 2 and list_contains(coalesce(w.particles, []), lower(toks[1]))
                  then 2 else 1 end as start,
             w.comp2, w.comp3
      from k, words w),
c as (select *,
             (n - start + 1 >= 2 and list_contains(coalesce(comp2, []),
                                                   lower(array_to_string(toks[start:start + 1], ' ')))) as c2,
             (n - start + 1 >= 3 and list_contains(coalesce(comp3, []),
                                                   lower(array_to_string(toks[start:start + 2], ' ')))) as c3
      from p),
f as (select *, (start - 1) + case when c2 then 2 when c3 then 3 else 1 end as fl from c)
select full_name,
       case when st = '' or lower(st) in ('nan', 'none') or n = 0 then ''
            when n = 1 then toks[1] else array_to_string(toks[1:fl], ' ') end as first_name,
       case when st = '' or lower(st) in ('nan', 'none') or n <= 1 then ''
            else array_to_string(toks[fl + 1:], ' ') end as last_name
from f
"""
