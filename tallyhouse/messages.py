"""Message strings that jobs write to tables. Downstream systems match on the exact text, so do not change them."""

# Rejection reasons.
NEGATIVE_BUDGET = "El monto no puede ser negativo"
BUDGET_HAS_EXPENSES = "No se puede eliminar un presupuesto con gastos asociados"
NEGATIVE_INCOME = "El monto del ingreso no puede ser negativo"
CUSTOMER_HAS_BALANCE_DUE = (
    "El cliente tiene saldo pendiente y no puede realizar un nuevo alquiler."
)
NAME_TOO_LONG = "name too long"
RATE_TOO_LARGE = "rate out of range"
BAD_KEY = "bad key"
MISSING_VALUE = "missing value"
TOO_LONG = "too long"

# Log actions and statuses.
BUDGET_UPDATED = "ACTUALIZADO"
BUDGET_CLOSED = "CERRADO"
RENTER_UPDATED = "UPDATE"

# Templates for audit snapshots, notifications and responses; each {} is filled from one column.
RENTER_SNAPSHOT = "nombre:{}, apellidos:{}, email:{}"
RENTAL_DELETED = "Se eliminó el alquiler con ID: {}"
FILM_IDLE = 'La película "{}" no ha sido alquilada en el último año.'
COUNTRY_SMALL = "{} tiene menos de {} millones de habitantes"
COUNTRY_LARGE = "{} tiene más de {} millones de habitantes"
COUNTRY_UNKNOWN = "el pais {} no fue encontrado en la bd"
CONTINENT_EMPTY = "no se encontro pais en ese continente"
