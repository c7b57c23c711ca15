"""Column names for the flattened measurement record."""

# Maps each attribute to its column name: instrument attributes in output order, followed by derived attributes.
# Existing tables depend on these names, including the spelling "tmp30".
FLAT_COLUMN_NAMES = {
    "file_abs_path": "file_abs_path",
    "file_name": "file_name",
    "IntegrationTime": "integration_time",
    "CCDTemperature": "ccd_temp",
    "DCCCDTemperature": "dc_ccd_temp",
    "Last Dark Current": "last_dark_current",
    "Signal Level (Counts)": "signal_level_cnt",
    "Signal Level (%)": "signal_level_percent",
    "Radiometric": "bird_all",
    "Photometric": "illum",
    "UVA": "cas_uva",
    "UVB": "cas_uvb",
    "UVC": "cas_uvc",
    "VIS": "bird_vis",
    "Tristimulus_X": "tri_x",
    "Tristimulus_Y": "tri_y",
    "Tristimulus_Z": "tri_z",
    "FootLambert": "foot_lambert",
    "ColorCoordinates/x": "color_co_x",
    "ColorCoordinates/y": "color_co_y",
    "ColorCoordinates/z": "color_co_z",
    "ColorCoordinates/u": "color_co_u",
    "ColorCoordinates/v1960": "color_co_v1960",
    "ColorCoordinates/v1976": "color_co_v1976",
    "PeakWavelength": "peak_wl",
    "CentroidWavelength": "cent_wl",
    "DominantWavelength": "domi_wl",
    "Purity": "purity",
    "Width50": "width50",
    "CCT": "cct",
    "CCT_JIS": "cct_jis",
    "PlanckDistance": "planck_dist",
    "SDCM": "sdcm",
    "RedEffect": "red_effect",
    "VisEffect": "vis_effect",
    "CRI": "cri",
    "CRI/CRI01": "cri01",
    "CRI/CRI02": "cri02",
    "CRI/CRI03": "cri03",
    "CRI/CRI04": "cri04",
    "CRI/CRI05": "cri05",
    "CRI/CRI06": "cri06",
    "CRI/CRI07": "cri07",
    "CRI/CRI08": "cri08",
    "CRI/CRI09": "cri09",
    "CRI/CRI10": "cri10",
    "CRI/CRI11": "cri11",
    "CRI/CRI12": "cri12",
    "CRI/CRI13": "cri13",
    "CRI/CRI14": "cri14",
    "CRI/CRI15": "cri15",
    "CRI/CRI16": "cri16",
    "CDI": "cdi",
    "TM30FidelityIndex": "tm30_fi_idx",
    "TM30FidelityIndex/Rfh01": "tm30_fi_idx_01",
    "TM30FidelityIndex/Rfh02": "tm30_fi_idx_02",
    "TM30FidelityIndex/Rfh03": "tm30_fi_idx_03",
    "TM30FidelityIndex/Rfh04": "tm30_fi_idx_04",
    "TM30FidelityIndex/Rfh05": "tm30_fi_idx_05",
    "TM30FidelityIndex/Rfh06": "tm30_fi_idx_06",
    "TM30FidelityIndex/Rfh07": "tm30_fi_idx_07",
    "TM30FidelityIndex/Rfh08": "tm30_fi_idx_08",
    "TM30FidelityIndex/Rfh09": "tm30_fi_idx_09",
    "TM30FidelityIndex/Rfh10": "tm30_fi_idx_10",
    "TM30FidelityIndex/Rfh11": "tm30_fi_idx_11",
    "TM30FidelityIndex/Rfh12": "tm30_fi_idx_12",
    "TM30FidelityIndex/Rfh13": "tm30_fi_idx_13",
    "TM30FidelityIndex/Rfh14": "tm30_fi_idx_14",
    "TM30FidelityIndex/Rfh15": "tm30_fi_idx_15",
    "TM30FidelityIndex/Rfh16": "tm30_fi_idx_16",
    "TM30GamutIndex": "tmp30_gam_idx",
    "TM30GraphicShifts/Chroma01": "tmp30_grph_ch01",
    "TM30GraphicShifts/Chroma02": "tmp30_grph_ch02",
    "TM30GraphicShifts/Chroma03": "tmp30_grph_ch03",
    "TM30GraphicShifts/Chroma04": "tmp30_grph_ch04",
    "TM30GraphicShifts/Chroma05": "tmp30_grph_ch05",
    "TM30GraphicShifts/Chroma06": "tmp30_grph_ch06",
    "TM30GraphicShifts/Chroma07": "tmp30_grph_ch07",
    "TM30GraphicShifts/Chroma08": "tmp30_grph_ch08",
    "TM30GraphicShifts/Chroma09": "tmp30_grph_ch09",
    "TM30GraphicShifts/Chroma10": "tmp30_grph_ch10",
    "TM30GraphicShifts/Chroma11": "tmp30_grph_ch11",
    "TM30GraphicShifts/Chroma12": "tmp30_grph_ch12",
    "TM30GraphicShifts/Chroma13": "tmp30_grph_ch13",
    "TM30GraphicShifts/Chroma14": "tmp30_grph_ch14",
    "TM30GraphicShifts/Chroma15": "tmp30_grph_ch15",
    "TM30GraphicShifts/Chroma16": "tmp30_grph_ch16",
    "TM30GraphicShifts/Hue01": "tmp30_grph_hu01",
    "TM30GraphicShifts/Hue02": "tmp30_grph_hu02",
    "TM30GraphicShifts/Hue03": "tmp30_grph_hu03",
    "TM30GraphicShifts/Hue04": "tmp30_grph_hu04",
    "TM30GraphicShifts/Hue05": "tmp30_grph_hu05",
    "TM30GraphicShifts/Hue06": "tmp30_grph_hu06",
    "TM30GraphicShifts/Hue07": "tmp30_grph_hu07",
    "TM30GraphicShifts/Hue08": "tmp30_grph_hu08",
    "TM30GraphicShifts/Hue09": "tmp30_grph_hu09",
    "TM30GraphicShifts/Hue10": "tmp30_grph_hu10",
    "TM30GraphicShifts/Hue11": "tmp30_grph_hu11",
    "TM30GraphicShifts/Hue12": "tmp30_grph_hu12",
    "TM30GraphicShifts/Hue13": "tmp30_grph_hu13",
    "TM30GraphicShifts/Hue14": "tmp30_grph_hu14",
    "TM30GraphicShifts/Hue15": "tmp30_grph_hu15",
    "TM30GraphicShifts/Hue16": "tmp30_grph_hu16",
    "lwr": "lwr",
    "mwr": "mwr",
    "swr": "swr",
    "narr": "narr",
    "auv": "auv",
    "duv": "duv",
    "euv": "euv",
    "euva": "euva",
    "euva_ratio": "euva_ratio",
    "euvb": "euvb",
    "euvb_ratio": "euvb_ratio",
    "tuv": "tuv",
    "uva": "uva",
    "uvb": "uvb",
    "uvi": "uvi",
}

# String-typed attributes. All others are numeric.
FLAT_TEXT_KEYS = ("file_abs_path", "file_name")
