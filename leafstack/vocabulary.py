"""Enum values and domain constants shared across jobs."""

# Fact table enum values, ordered by numeric code starting at 1.
GROWTH_STAGES = ("Semis", "Végétatif", "Bouton", "Récolte")
REPORTED_GRADES = ("Premium", "Standard", "Rejet")
DATA_SOURCES = ("IoT", "API", "ML", "Lab")

# Grades assigned by rules and models, from worst to best.
QUALITY_GRADES = ("REJECT", "STANDARD", "PREMIUM")

# Physical zone -> logical zone names used by planners.
LOGICAL_ZONES = {
    "Z1": ("ZONE_A", "ZONE_GERMINATION"),
    "Z2": ("ZONE_B", "ZONE_CROISSANCE"),
    "Z3": ("NURSERY",),
}

PLANTS_PER_TRAY = 20
TARGET_WEIGHT_G = 50.0
EUR_PER_DIRHAM = 0.092
