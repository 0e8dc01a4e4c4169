"""Type aliases for the three storage backends that a migration can read from and write to."""

from tablehaul.sources.session_catalog import CatalogTable, CatalogWarehouse
from tablehaul.sources.sql_warehouse import SqlTable, SqlWarehouse
from tablehaul.sources.table import Table
from tablehaul.sources.warehouse import Warehouse

AnyWarehouse = Warehouse | SqlWarehouse | CatalogWarehouse
AnyTable = Table | SqlTable | CatalogTable
