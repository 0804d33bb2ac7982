"""Business rules for cleaning listings, with defaults for laptops sold in Brazil."""

from collections.abc import Sequence
from dataclasses import dataclass

# (lowercase keyword, brand) pairs in match priority order.
BrandDictionary = Sequence[tuple[str, str]]

# Laptop brand keywords. Product lines come first because they are more specific.
BRAND_KEYWORDS: BrandDictionary = (
    ("galaxy book", "Samsung"),
    ("macbook", "Apple"),
    ("legion", "Lenovo"),
    ("rog", "Asus"),
    ("dell", "Dell"),
    ("hp", "HP"),
    ("lenovo", "Lenovo"),
    ("acer", "Acer"),
    ("apple", "Apple"),
    ("asus", "Asus"),
    ("samsung", "Samsung"),
    ("positivo", "Positivo"),
    ("vaio", "Vaio"),
    ("multilaser", "Multilaser"),
    ("lg", "LG"),
    ("atfly", "Atfly"),
    ("msi", "MSI"),
    ("gigabyte", "Gigabyte"),
    ("toshiba", "Toshiba"),
    ("realme", "Realme"),
    ("xiaomi", "Xiaomi"),
    ("redmi", "Redmi"),
    ("huawei", "Huawei"),
    ("chuwi", "Chuwi"),
    ("teclast", "Teclast"),
    ("concórdia", "Concórdia"),
    ("philco", "Philco"),
)

# Product-line aliases for inferring a missing brand. Not used during cleaning.
BRAND_ALIASES: BrandDictionary = (
    ("ideapad", "Lenovo"),
    ("thinkpad", "Lenovo"),
    ("yoga", "Lenovo"),
    ("compaq", "HP"),
    ("chromebook", "Acer"),
    ("aspire", "Acer"),
    ("nitro", "Acer"),
    ("predator", "Acer"),
    ("swift", "Acer"),
    ("alienware", "Dell"),
    ("ultra", "Multilaser"),
)

# Terms that identify accessories or spare parts. A trailing space requires a following word.
NOISE_TERMS: Sequence[str] = (
    "capa",
    "skin",
    "pelicula",
    "bolsa",
    "maleta",
    "estojo",
    "case",
    "fonte",
    "carregador",
    "bateria",
    "teclado",
    "mouse",
    "tela",
    "display",
    "ssd",
    "memoria",
    "cabo",
    "dobradica",
    "carcaca",
    "suporte",
    "cooler",
    "ventilador",
    "base",
    "adesivo",
    "hub",
    "adaptador",
    "placa",
    "peças",
    "gabinete",
    "para o",
    "para",
    "peça",
    "dobradiças",
    "moldura",
    "compatible ",
    "compatível",
)

UNKNOWN_BRAND = "Unknown"


@dataclass(frozen=True)
class CleaningRules:
    """Rules that define a valid laptop offer. Override the defaults for other product categories.

    Attributes:
        brand_keywords: the first keyword that matches a listing's text determines its brand.
        noise_terms: a whole-word match in the title flags the listing as an accessory.
        price_min: the lowest plausible current price, inclusive.
        price_max: the highest plausible current price, inclusive.
        old_price_floor: a list price below this threshold is treated as an instalment amount.
    """

    brand_keywords: BrandDictionary = BRAND_KEYWORDS
    noise_terms: Sequence[str] = NOISE_TERMS
    price_min: float = 1000.0
    price_max: float = 10000.0
    old_price_floor: float = 500.0

    @property
    def canonical_brands(self) -> list[str]:
        """Return the sorted, distinct brands allowed in a clean listing."""
        return sorted({brand for _, brand in self.brand_keywords})


DEFAULT_RULES = CleaningRules()
