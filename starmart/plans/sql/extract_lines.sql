-- DuckDB views of the delivered files and their lines.

CREATE VIEW file_header AS
SELECT 'order' AS kind,
    'NumeroPedido;DtHoraPedido;DtHoraIntegracaoERP;Dt Separacao Estoque;DtNotaFiscal;'
    || 'Dt_Despacho_Transportadora;DtEntregaCliente;Cod Loja;Loja-Nome;CategoriaProduto;'
    || 'HouveDesconto;CanalPedido;QTD.Itens;ValorLiquidoPedido(R$);Bairro Entrega;Vlr Bruto;'
    || 'Desc.(R$);Un_Devolvidas;Itens-Cancelados;Peso (kg);Vlr.Frete' AS "header"
UNION ALL
SELECT 'store', 'CodLoja;NomeLoja;Cidade;UF;Mesorregiao;PopulacaoCidade;AreaVenda_m2;'
    || 'FaixaFranquia;FormatoLoja;CodCDReferencia;DtUltimaAtualizacao'
UNION ALL
SELECT 'store_area',
    'CodLoja;NomeLoja;CodPraca;NomePraca;Regional;DomiciliosComPet;PercentualPublico';

CREATE VIEW extract_file AS
SELECT file_name, kind, "header", [
        regexp_replace(piece, '\r$', '')
        FOR piece IN string_split(regexp_replace(try(decode(content)), '^\x{FEFF}', ''), chr(10))
    ] AS lines,
    CASE WHEN lines IS NULL THEN 'bad_encoding' WHEN lines[1] = "header" THEN 'loaded'
        ELSE 'bad_header' END AS status
FROM extract_files LEFT JOIN file_header USING (kind);

CREATE VIEW extract_line AS
SELECT file_name, kind, CAST(line_no AS INTEGER) AS line_no, string_split(line, ';') AS f,
    len(f) = len(string_split("header", ';')) AS is_loaded
FROM (
    SELECT file_name, kind, "header", unnest(lines) AS line,
        unnest(range(1, len(lines) + 1)) AS line_no
    FROM extract_file WHERE status = 'loaded')
WHERE line NOT IN ('', "header");

CREATE VIEW extract_order AS
SELECT file_name, line_no, f[1] AS order_number, f[2] AS ordered_at, f[3] AS intake_at,
    f[4] AS picked_on, f[5] AS invoiced_on, f[6] AS dispatched_on, f[7] AS delivered_on,
    f[8] AS store_code, f[9] AS store_name, f[10] AS category, f[11] AS discounted,
    f[12] AS channel, f[13] AS items, f[14] AS net_amount, f[15] AS district,
    f[16] AS gross_amount, f[17] AS discount_amount, f[18] AS returned_units,
    f[19] AS cancelled_items, f[20] AS weight_kg, f[21] AS freight_amount
FROM extract_line WHERE kind = 'order' AND is_loaded;

CREATE VIEW named_extract_order AS
SELECT o.*, coalesce(target_name, cleaned_name) AS lookup_name
FROM (
    SELECT *, norm(replace(replace(store_name, '/SC', ''), '  ', ' ')) AS cleaned_name
    FROM extract_order) o
LEFT JOIN name_alias ON alias_name = cleaned_name;
