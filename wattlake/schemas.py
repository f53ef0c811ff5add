"""Field lists and default constants shared by the jobs.

Column names follow the lake tables: ASCII snake_case, with the certificate's
published field names lower-cased, accents dropped and symbols turned into
underscores (see ``wattlake.functions.text.published_key_to_column``).
"""

from __future__ import annotations

# Years the consumption jobs stage and analyse.
STAGED_YEARS = (2021, 2022, 2023)

# Consumption table columns, in landed order.
CONSUMPTION_COLUMNS = (
    "annee", "code_iris", "nom_iris", "numero_de_voie", "indice_de_repetition",
    "type_de_voie", "libelle_de_voie", "code_commune", "nom_commune",
    "code_departement", "code_region", "segment_de_client", "nombre_de_logements",
    "consommation_annuelle_totale_de_l_adresse_mwh",
    "consommation_annuelle_moyenne_par_site_de_l_adresse_mwh",
    "consommation_annuelle_moyenne_de_la_commune_mwh", "adresse",
)

# Consumption columns that are codes: always text, never inferred as numbers.
CONSUMPTION_CODE_COLUMNS = (
    "code_iris", "numero_de_voie", "indice_de_repetition", "code_commune",
    "code_departement", "code_region",
)

# The measure analysed: mean yearly MWh per site (dwelling) at the address.
PER_SITE_MWH = "consommation_annuelle_moyenne_par_site_de_l_adresse_mwh"
TOTAL_MWH = "consommation_annuelle_totale_de_l_adresse_mwh"
COMMUNE_MEAN_MWH = "consommation_annuelle_moyenne_de_la_commune_mwh"
DWELLINGS = "nombre_de_logements"

# Parts of the consumption address key and of the registry address key.
CONSUMPTION_KEY_PARTS = ("adresse", "code_commune", "nom_commune")
REGISTRY_KEY_PARTS = ("numero", "nom_voie", "code_insee", "nom_commune")

# Columns appended by the address match.
MATCH_COLUMNS = ("adresse_brute", "adresse_normalisee_insee", "id")

# Registry columns as landed in the per-department shards.
REGISTRY_COLUMNS = (
    "id", "id_fantoir", "numero", "rep", "nom_voie", "code_postal", "code_insee",
    "nom_commune", "code_insee_ancienne_commune", "nom_ancienne_commune", "x", "y",
    "lon", "lat", "type_position", "alias", "nom_ld", "libelle_acheminement",
    "nom_afnor", "source_position", "source_nom_voie", "certification_commune",
    "cad_parcelles",
)

# Closed energy-class bands in kWh/m2 of primary energy, as the report uses them.
# A value between two bands (50.5, 450.5) belongs to none and is "Inconnu".
ENERGY_CLASS_BANDS = (
    ("A", 0.0, 50.0),
    ("B", 51.0, 90.0),
    ("C", 91.0, 150.0),
    ("D", 151.0, 230.0),
    ("E", 231.0, 330.0),
    ("F", 331.0, 450.0),
    ("G", 451.0, None),
)
UNKNOWN_CLASS = "Inconnu"

# Target intensity (kWh/m2) reached by moving a dwelling to each class.
CLASS_TARGET_KWH_M2 = (
    ("A", 25.0),
    ("B", 70.5),
    ("C", 120.5),
    ("D", 190.5),
    ("E", 280.5),
    ("F", 390.5),
    ("G", 500.0),
)

# Electricity tariffs in euros per kWh.
TARIFFS_EUR_KWH = (
    ("Base", 0.2516),
    ("Heures Pleines", 0.27),
    ("Heures Creuses", 0.2068),
)

# Gap band (kWh) of the analysis rows kept by the report, ends included.
GAP_BAND_KWH = (-800.0, 1000.0)

# Descriptors the address report shows from the first certificate record.
REPORT_DESCRIPTORS = (
    "type_batiment", "etiquette_dpe", "type_installation_chauffage",
    "type_energie_principale_chauffage", "qualite_isolation_murs",
    "qualite_isolation_menuiseries", "zone_climatique", "modele_dpe",
    "indicateur_confort_ete",
)

# The eighteen categorical columns the consumption model encodes.
DASHBOARD_CATEGORIES = (
    "type_installation_ecs_general", "qualite_isolation_menuiseries",
    "qualite_isolation_murs", "modele_dpe", "indicateur_confort_ete",
    "type_energie_n_1", "date_fin_validite_dpe", "type_batiment", "zone_climatique",
    "type_installation_chauffage", "type_energie_principale_chauffage",
    "qualite_isolation_enveloppe", "etiquette_ges", "etiquette_dpe",
    "qualite_isolation_plancher_bas", "qualite_isolation_plancher_haut_comble_amenage",
    "besoin_refroidissement", "besoin_ecs",
)

# Numeric certificate features of the consumption model (text in the lake).
MODEL_FEATURES = (
    "surface_habitable_logement", "conso_5_usages_par_m2_e_primaire",
    "conso_5_usages_e_primaire", "cout_total_5_usages", "emission_ges_5_usages",
    "ubat_w_m2_k", "hauteur_sous_plafond",
)

# Analysis-table columns derived from metered use: never model features.
CONSUMPTION_MEASURES = (DWELLINGS, TOTAL_MWH, PER_SITE_MWH, COMMUNE_MEAN_MWH)

# Segmentation features: seventeen certificate measures plus two derived gaps.
PRIMARY_FINAL_GAP = "ecart_conso_5_usages"
PRIMARY_FINAL_GAP_M2 = "ecart_conso_5_usages_m2"
CLUSTERING_FEATURES = (
    "conso_5_usages_e_primaire", "conso_5_usages_e_finale", PRIMARY_FINAL_GAP,
    "conso_5_usages_par_m2_e_primaire", "conso_5_usages_m2_e_finale",
    PRIMARY_FINAL_GAP_M2, "cout_total_5_usages", "cout_chauffage",
    "emission_ges_5_usages", "emission_ges_5_usages_par_m2", "ubat_w_m2_k",
    "surface_habitable_logement", "conso_chauffage_depensier_e_finale",
    "emission_ges_chauffage_depensier", "conso_chauffage_e_primaire",
    "conso_chauffage_e_finale", "cout_chauffage_depensier",
    "cout_chauffage_energie_n_1", "conso_chauffage_depensier_e_primaire",
)

# The eighteen fields a certificate feed record carries, under their published keys.
FEED_FIELDS = (
    "N°DPE", "Date_établissement_DPE", "Date_réception_DPE", "Etiquette_DPE",
    "Etiquette_GES", "Conso_5_usages_par_m²_é_primaire", "Conso_5_usages_é_primaire",
    "Surface_habitable_logement", "Type_bâtiment", "Type_énergie_n°1",
    "Identifiant__BAN", "Adresse_(BAN)", "Code_INSEE_(BAN)", "Coût_total_5_usages",
    "Emission_GES_5_usages", "Qualité_isolation_murs", "_i", "_id",
)

# Certificate date columns checked by the validation report.
CERTIFICATE_DATE_COLUMNS = (
    "date_etablissement_dpe", "date_reception_dpe", "date_visite_diagnostiqueur",
    "date_fin_validite_dpe",
)

# Certificate columns that overviews of the wide certificate tables name one by one.
CERTIFICATE_OVERVIEW = (
    "n_dpe", "type_energie_n_1", "nom_commune_ban", "date_reception_dpe", "cout_total_5_usages",
    "emission_ges_5_usages", "code_postal_ban", "date_fin_validite_dpe", "type_batiment",
    "conso_5_usages_par_m2_e_primaire", "ubat_w_m2_k", "cout_chauffage", "emission_ges_5_usages_par_m2",
    "adresse_ban", "version_dpe", "surface_habitable_immeuble", "date_etablissement_dpe",
    "qualite_isolation_enveloppe", "adresse_brute", "qualite_isolation_menuiseries",
    "qualite_isolation_murs", "etiquette_ges", "modele_dpe", "etiquette_dpe", "nom_commune_brut",
    "conso_5_usages_e_finale", "i", "qualite_isolation_plancher_bas", "conso_5_usages_m2_e_finale",
    "hauteur_sous_plafond", "identifiant_ban", "surface_habitable_logement", "code_insee_ban",
    "score_ban", "conso_5_usages_e_primaire", "id",
)

# Of these, the ones that an overview of the report's input leaves to the others.
NOT_IN_REPORT_OVERVIEW = (
    "date_fin_validite_dpe", "cout_chauffage", "version_dpe", "surface_habitable_immeuble",
    "nom_commune_brut", "score_ban", "id",
)

# Columns that the certificate tables hold beside the declared certificate fields.
UNDECLARED_CERTIFICATE_COLUMNS = (
    "type_installation_ecs_general", "type_installation_chauffage",
    "type_energie_principale_chauffage", "zone_climatique", "indicateur_confort_ete",
    "qualite_isolation_plancher_haut_comble_amenage", "besoin_refroidissement",
    "besoin_ecs", "categorie_enr",
)

# Prefixes of certificate columns that must hold numbers.
CERTIFICATE_NUMBER_PREFIXES = ("conso_", "cout_", "emission_ges_", "surface_habitable_")
