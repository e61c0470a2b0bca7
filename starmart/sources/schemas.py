"""Explicit schemas for the raw inputs. Nothing is inferred; all business columns are strings."""

from __future__ import annotations

from dataclasses import dataclass

SEPARATOR = ";"


@dataclass(frozen=True)
class Layout:
    """A source file layout: its kind, staging table and header-to-column name mapping."""

    kind: str
    table: str
    fields: dict[str, str]

    @property
    def header(self) -> str:
        """The expected header line."""
        return SEPARATOR.join(self.fields)

    @property
    def columns(self) -> list[str]:
        """The staging column names, in file order."""
        return list(self.fields.values())

    @property
    def schema(self) -> str:
        """The staging table's DDL schema, with every column typed as string."""
        return ", ".join(f"{name} string" for name in self.columns)


# Source system headers mapped to staging column names, in file order.
ORDERS = Layout(
    "order",
    "stg_order",
    {
        "NumeroPedido": "order_number",
        "DtHoraPedido": "ordered_at",
        "DtHoraIntegracaoERP": "intake_at",
        "Dt Separacao Estoque": "picked_on",
        "DtNotaFiscal": "invoiced_on",
        "Dt_Despacho_Transportadora": "dispatched_on",
        "DtEntregaCliente": "delivered_on",
        "Cod Loja": "store_code",
        "Loja-Nome": "store_name",
        "CategoriaProduto": "category",
        "HouveDesconto": "discounted",
        "CanalPedido": "channel",
        "QTD.Itens": "items",
        "ValorLiquidoPedido(R$)": "net_amount",
        "Bairro Entrega": "district",
        "Vlr Bruto": "gross_amount",
        "Desc.(R$)": "discount_amount",
        "Un_Devolvidas": "returned_units",
        "Itens-Cancelados": "cancelled_items",
        "Peso (kg)": "weight_kg",
        "Vlr.Frete": "freight_amount",
    },
)
STORES = Layout(
    "store",
    "stg_store",
    {
        "CodLoja": "store_code",
        "NomeLoja": "store_name",
        "Cidade": "city",
        "UF": "state",
        "Mesorregiao": "subregion",
        "PopulacaoCidade": "city_population",
        "AreaVenda_m2": "floor_m2",
        "FaixaFranquia": "tier",
        "FormatoLoja": "store_format",
        "CodCDReferencia": "depot_code",
        "DtUltimaAtualizacao": "updated_on",
    },
)
STORE_AREAS = Layout(
    "store_area",
    "stg_store_area",
    {
        "CodLoja": "store_code",
        "NomeLoja": "store_name",
        "CodPraca": "area_code",
        "NomePraca": "area_name",
        "Regional": "region",
        "DomiciliosComPet": "households",
        "PercentualPublico": "weight",
    },
)
LAYOUTS = (ORDERS, STORES, STORE_AREAS)

# Manually maintained lookup tables have no source system, so headers match their column names.
_LOOKUP_TABLE_COLUMNS = {
    "store_aliases": ("alias_name", "target_name"),
    "district_areas": ("district", "area_code"),
}
TEXT_TABLES = {
    **{layout.table: layout for layout in LAYOUTS},
    **{
        name: Layout(name, name, {c: c for c in columns})
        for name, columns in _LOOKUP_TABLE_COLUMNS.items()
    },
}

INPUT_SCHEMAS = {
    **{name: layout.schema for name, layout in TEXT_TABLES.items()},
    "store_snapshots": f"record_id bigint, {STORES.schema}",
    "order_updates": (
        f"update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, {ORDERS.schema}"
    ),
    "extract_files": "file_name string, kind string, content binary",
}
