"""Default specialty lookup for sites that don't maintain their own."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.sources.tables import create_small_dataframe

# Admitting specialties by group, spelt as in US diabetes encounter records.
STANDARD_SPECIALTIES = {
    "Internal_Medicine": (
        "InternalMedicine",
        "Hospitalist",
        "Nephrology",
        "Pulmonology",
        "Gastroenterology",
        "Endocrinology",
        "Endocrinology-Metabolism",
        "InfectiousDiseases",
        "Rheumatology",
        "Hematology",
    ),
    "Surgery": (
        "Surgery-General",
        "Surgeon",
        "SurgicalSpecialty",
        "Surgery-Neuro",
        "Surgery-Vascular",
        "Surgery-Thoracic",
        "Surgery-Cardiovascular/Thoracic",
        "Surgery-Cardiovascular",
        "Surgery-Maxillofacial",
        "Surgery-Plastic",
        "Surgery-Colon&Rectal",
        "Orthopedics",
        "Orthopedics-Reconstructive",
        "Urology",
        "Ophthalmology",
        "Podiatry",
        "Dentistry",
        "Proctology",
    ),
    "Cardiology": ("Cardiology",),
    "Emergency_Critical_Care": (
        "Emergency/Trauma",
        "Anesthesiology",
        "Anesthesiology-Pediatric",
    ),
    "Pediatrics": (
        "Pediatrics",
        "Pediatrics-CriticalCare",
        "Pediatrics-Endocrinology",
        "Pediatrics-Pulmonology",
        "Cardiology-Pediatric",
        "Surgery-Pediatric",
        "Pediatrics-Hematology-Oncology",
        "Pediatrics-Neurology",
        "Pediatrics-EmergencyMedicine",
        "Pediatrics-AllergyandImmunology",
    ),
    "Psych_Neuro": (
        "Psychiatry",
        "Psychology",
        "Psychiatry-Child/Adolescent",
        "Neurology",
        "Neurophysiology",
    ),
    "OBGYN": (
        "ObstetricsandGynecology",
        "Gynecology",
        "Obstetrics",
        "Obsterics&Gynecology-GynecologicOnco",
        "Perinatology",
    ),
    "Family_Outpatient": (
        "Family/GeneralPractice",
        "Osteopath",
        "OutreachServices",
        "AllergyandImmunology",
        "Dermatology",
        "PhysicalMedicineandRehabilitation",
    ),
    "Diagnostics_Other": (
        "Radiologist",
        "Radiology",
        "Pathology",
        "Oncology",
        "Hematology/Oncology",
        "Speech",
    ),
}


def create_specialty_lookup(spark: SparkSession) -> DataFrame:
    """Create the default lookup table from ``medical_specialty`` to ``specialty_group``."""
    rows = [
        {"medical_specialty": specialty, "specialty_group": group}
        for group, specialties in STANDARD_SPECIALTIES.items()
        for specialty in specialties
    ]
    return create_small_dataframe(
        spark, rows, "medical_specialty string, specialty_group string"
    )
