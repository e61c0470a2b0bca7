-- DuckDB macros that read raw text and compute figures. They are written apart from the Spark
-- functions, so that comparing the two engines tests both.

CREATE MACRO txt(s) AS coalesce(s, '');
CREATE MACRO trimmed(s) AS trim(txt(s), ' ');
CREATE MACRO fold(s) AS regexp_replace(
    translate(upper(txt(s)), 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN'),
    '[\x{0300}-\x{036F}]', '', 'g');
CREATE MACRO norm(s) AS fold(trimmed(s));

CREATE MACRO read_integer(s) AS CASE
    WHEN regexp_full_match(trimmed(s), '[+-]?[0-9]+') THEN try_cast(trimmed(s) AS INTEGER) END;
CREATE MACRO read_grouped(s) AS read_integer(replace(s, '.', ''));
CREATE MACRO decimal_text(s) AS regexp_extract(trimmed(s), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$');
CREATE MACRO bare_amount(s) AS replace(replace(txt(s), 'R$', ''), ' ', '');
CREATE MACRO read_money(s) AS try_cast(decimal_text(CASE
    WHEN contains(s, ',') THEN translate(bare_amount(s), ',.', '.')
    ELSE bare_amount(s) END) AS DECIMAL(15, 2));

CREATE MACRO read_clock(s, day_and_month) AS CASE
    WHEN regexp_full_match(trimmed(s),
        '[0-9]{1,2}/[0-9]{1,2}/(19|20)[0-9]{2} (0?[1-9]|1[0-2]):[0-9]{2} [AaPp][Mm]')
    THEN try_strptime(upper(trimmed(s)), day_and_month || '/%Y %I:%M %p') END;
CREATE MACRO read_time(s) AS read_clock(s, '%m/%d');
CREATE MACRO read_date(s) AS CASE
    WHEN regexp_matches(trimmed(s), '^(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}([ T]|$)')
    THEN try_cast(left(trimmed(s), 10) AS DATE) END;
CREATE MACRO read_day_first(s) AS CASE
    WHEN regexp_full_match(trimmed(s), '[0-9]{1,2}/[0-9]{1,2}/(19|20)[0-9]{2}')
    THEN CAST(try_strptime(trimmed(s), '%d/%m/%Y') AS DATE) END;
CREATE MACRO day_key(x) AS coalesce(CAST(strftime(x, '%Y%m%d') AS INTEGER), -1);

CREATE MACRO category_of(folded) AS CASE
    WHEN contains(folded, 'MED') THEN 'Medicamento'
    WHEN contains(folded, 'PETISC') THEN 'Petisco'
    WHEN contains(folded, 'RA') THEN 'Racao'
    WHEN contains(folded, 'HIG') THEN 'Higiene'
    WHEN contains(folded, 'BRINQ') THEN 'Brinquedo'
    WHEN contains(folded, 'ACESS') THEN 'Acessorio'
    WHEN contains(folded, 'SERV') THEN 'Servico'
    ELSE 'Nao Informado' END;
CREATE MACRO group_of(x) AS CASE
    WHEN x IN ('Medicamento', 'Higiene') THEN 'Saude e Higiene'
    WHEN x IN ('Petisco', 'Racao') THEN 'Alimentacao'
    WHEN x IN ('Brinquedo', 'Acessorio', 'Servico') THEN 'Bem-estar'
    ELSE 'Nao Informado' END;
CREATE MACRO channel_of(folded) AS CASE
    WHEN contains(folded, 'WHATS') THEN 'WhatsApp'
    WHEN contains(folded, 'APP') THEN 'App'
    WHEN contains(folded, 'SITE') THEN 'Site'
    WHEN contains(folded, 'LOJA') THEN 'Loja Fisica'
    WHEN contains(folded, 'TEL') THEN 'Telefone'
    ELSE 'Nao Informado' END;
CREATE MACRO flag_of(normed) AS CASE
    WHEN normed IN ('S', 'SIM', '1', 'X', 'TRUE', 'V') THEN 'Sim'
    WHEN normed IN ('N', 'NAO', '0', 'FALSE', 'F') THEN 'Nao'
    ELSE 'Nao Informado' END;
CREATE MACRO band_of(x) AS CASE
    WHEN x IS NULL THEN 'Nao Informado' WHEN x > 400 THEN 'Grande' WHEN x >= 150 THEN 'Media'
    ELSE 'Pequena' END;
CREATE MACRO tier_of(s) AS if(trimmed(s) = '', 'NAO INFORMADO', norm(s));

-- DuckDB divides decimals as doubles, so figures are rounded in whole numbers.
CREATE MACRO millionths(x) AS CAST(CAST(x AS DECIMAL(30, 6)) * 1000000 AS HUGEINT);
CREATE MACRO cents(x) AS CAST(CAST(x AS DECIMAL(30, 2)) * 100 AS HUGEINT);
CREATE MACRO nearest(top, bottom) AS CAST(
    sign(top) * sign(bottom) * ((2 * abs(top) + abs(bottom)) // nullif(2 * abs(bottom), 0))
    AS DECIMAL(30, 0));
CREATE MACRO two_places(top, bottom) AS CAST(nearest(100 * top, bottom) * 0.01 AS DECIMAL(25, 2));
CREATE MACRO figure(top, bottom) AS two_places(millionths(top), millionths(bottom));
CREATE MACRO pct(top, bottom) AS two_places(100 * millionths(top), millionths(bottom));
CREATE MACRO mean_of(x) AS figure(sum(x), count(x));
CREATE MACRO rows_where(x) AS count(CASE WHEN x THEN 1 END);
