"""Signature rules for detecting licenses and rights notices.

Patterns are Java regular expressions that match whole words in normalized text (lowercase words joined by single
spaces). ASCII punctuation is a word separator, so "CC BY-NC 4.0" is normalized to ``cc by nc 4 0``. Labels are
lowercase SPDX identifiers where available.
"""

from collections.abc import Iterator
from typing import NamedTuple

# Rule priorities, lowest to highest. GRANT is more specific than VERSION ("or later", an exception) or matches the
# license text itself. DENIAL marks the matched span as not granting a license.
MENTION, NAME, VERSION, GRANT, DENIAL = range(1, 6)


class LicenseRule(NamedTuple):
    """A regex rule with a keyword prefilter. Every ``pattern`` match must contain one of the space-separated ``keywords``."""

    label: str | None
    keywords: str
    pattern: str
    priority: int = NAME


# Generic phrases that indicate terms of use without identifying the exact license.
PHRASE_RULES = (
    LicenseRule("cc-by", "cc", "cc by", MENTION),
    LicenseRule("gpl", "general", "general public license", MENTION),
    LicenseRule("reserved", "reserved", "all rights reserved", MENTION),
)

_LICENSE_PATTERN = "licen[cs]e"

_DENIAL_PATTERNS = (
    (
        "under",
        r"(?:not|never|no longer) (?:licen[cs]ed|released|distributed|available) under(?: the| a)?(?: gnu)? \w+",
    ),
    ("covered", r"not covered by(?: the| a)?(?: gnu)? \w+"),
    (
        "incompatible compatible",
        r"(?:incompatible|compatible) with(?: the)?(?: gnu)? (?:[al]?gpl\w*|general public)",
    ),
    ("incompatible compatible", r"[al]?gpl(?:v\d)? (?:in)?compatible"),
    ("domain", "not(?: yet)? in the public domain"),
    ("domain", "public domain (?:name|names|registry|server)"),
    ("cc", "cc by (?:e mail|email|mail|fax|post|default|mistake)"),
)

# Excerpts from the license texts.
_GRANT_PATTERNS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "isc",
        "hereby",
        "permission to use copy modify and(?: or)? distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the name of(?: [^ ]+){1,12}? nor the names of its contributors may be used "
        "to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    ("apache-2.0", "apache", "(?:www )?apache org licenses license 2 0"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "gpl",
        "redistribute",
        "this program is free software you can redistribute it and or modify it",
    ),
    (
        "lgpl",
        "redistribute",
        "this library is free software you can redistribute it and or modify it",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "cc0-1.0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "postgresql",
        "hereby",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "hpnd",
        "publicity",
        "not be used in advertising or publicity pertaining to distribution of the software",
    ),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license you may obtain",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    ("mpl-1.1", "developer", "the initial developer of the original code is"),
    ("cddl", "cddl", "when distributing covered code include this cddl header"),
    ("epl", "eclipse", "(?:www )?eclipse org legal epl"),
    (
        "eupl",
        "commission",
        "as soon (?:as )?they will be approved by the european commission",
    ),
    (
        "agpl",
        "cooperation",
        "to ensure cooperation with the community in the case of network server software",
    ),
    (
        "gfdl",
        "document",
        "permission is granted to copy distribute and or modify this document",
    ),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("x11", "consortium", "the name of the x consortium shall not be used"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy(?: and or)? distribute"),
    (
        "verbatim",
        "verbatim",
        "verbatim copying and distribution of this entire article (?:is|are) permitted",
    ),
    (
        "latex2e",
        "verbatim",
        "permission is granted to make and distribute verbatim copies of this manual",
    ),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    ("ogl-uk", "sector", "contains public sector information licensed under"),
    (
        "public-domain",
        "government",
        "a work of the (?:u s|united states)(?: federal)? government",
    ),
    ("mit-0", "mit", "mit no attribution|identifier mit 0"),
    (
        "bsd-2-clause-views",
        "conclusions",
        "the views and conclusions contained in the software and documentation",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "bsd-3-clause-lbnl",
        "enhancements",
        "if you choose to make your enhancements available either publicly or",
    ),
    (
        "bsd-4-clause-uc",
        "berkeley",
        "includes software developed by the university of california berkeley",
    ),
    (
        "no-nuclear-use",
        "nuclear",
        "in the design construction operation or maintenance of any nuclear facility",
    ),
    ("php", "php", "this product includes php(?: software)? freely available from"),
    (
        "ssleay",
        "cryptographic",
        "this product includes cryptographic software written by",
    ),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("libpng", "png", "the png reference library is supplied as is"),
    (
        "ftl",
        "freetype",
        "this file is part of the freetype project and may only be used",
    ),
    (
        "tcl",
        "royalty",
        "no written agreement license or royalty fee is required for any of the authorized uses",
    ),
    (
        "sunpro",
        "sunpro sunsoft",
        "developed at (?:sunpro|sunsoft) a sun microsystems inc business",
    ),
    (
        "sleepycat",
        "accompanied",
        "must be accompanied by information on how to obtain complete source code",
    ),
    (
        "ms-rl",
        "reciprocal",
        "reciprocal grants for any file you distribute that contains code from the software",
    ),
    (
        "mpl-2.0-no-copyleft-exception",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "busl",
        "redistribute",
        "create derivative works redistribute and make non production use",
    ),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "sspl",
        "functionality",
        "if you make the functionality of the program or a modified version available",
    ),
    (
        "artistic-1.0",
        "semblance",
        "the copyright holder maintains some semblance of artistic control",
    ),
    (
        "artistic-2.0",
        "establishes",
        "this license establishes the terms under which a given free software package",
    ),
    (
        "blueoak-1.0.0",
        "permission",
        "gives everyone as much permission to work with this software as possible",
    ),
    (
        "nist-software",
        "nist",
        "nist developed software is provided by nist as a public service",
    ),
    ("unicode", "unicode", "obtaining a copy of the unicode data files"),
    (
        "w3c",
        "licensee",
        "by obtaining(?: using)? and or copying this work you the licensee agree",
    ),
    (
        "info-zip",
        "zip",
        "for the purposes of this copyright and license info zip is defined",
    ),
    ("vim", "charityware", "vim is charityware"),
    ("upl", "lrgrwrks", "listed in the lrgrwrks txt file"),
    (
        "fsfullr",
        "preserved",
        "with or without modifications as long as this notice is preserved",
    ),
    ("gutenberg", "gutenberg", "under the terms of the project gutenberg license"),
    ("ietf-trust", "ietf", "subject to bcp 78 and the ietf trust s legal provisions"),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    (
        "acm-notice",
        "classroom",
        "hard copies of (?:all or part|part or all) of this work for personal or classroom",
    ),
    ("ieee-notice", "ieee", "permission from ieee must be obtained for all other uses"),
    (
        "arxiv-nonexclusive",
        "arxiv",
        "arxiv org (?:perpetual non exclusive license|licenses nonexclusive distrib)",
    ),
    (
        "eu-reuse",
        "acknowledged",
        "(?:reuse|reproduction) is authori[sz]ed provided the source is acknowledged",
    ),
)

# License exceptions, which grant additional permissions on top of a license.
_EXCEPTION_PATTERNS = (
    (
        "font-exception-2.0",
        "font",
        "if you create a document which uses this font and embed this font",
    ),
    ("classpath-exception-2.0", "classpath", "classpath exception(?: 2 0)?"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc (?:runtime library )?exception"),
    ("linux-syscall-note", "syscall", "linux syscall note"),
    ("autoconf-exception", "autoconf", "autoconf (?:configure script )?exception"),
    ("bison-exception", "bison", "bison exception"),
    ("bootloader-exception", "bootloader", "bootloader exception"),
    ("ecos-exception-2.0", "ecos", "ecos exception"),
    ("fltk-exception", "fltk", "fltk exception"),
    ("freertos-exception-2.0", "freertos", "freertos exception"),
    (
        "gnat-exception",
        "instantiate",
        "if other files instantiate generics from this unit",
    ),
    (
        "libtool-exception",
        "libtool",
        "program or library that is built using gnu libtool|libtool exception",
    ),
    ("ocaml-lgpl-linking-exception", "ocaml", "ocaml(?: lgpl)? linking exception"),
    (
        "openssl-exception",
        "openssl",
        "link the code of(?: portions of)? this program with the openssl",
    ),
    ("qt-gpl-exception-1.0", "qt", "qt(?: company)? gpl exception"),
    ("qt-lgpl-exception-1.1", "qt", "qt(?: company)? lgpl exception"),
    ("swift-exception", "runtime", "with runtime library exception"),
    ("u-boot-exception-2.0", "boot", "u boot exception"),
    ("universal-foss-exception-1.0", "foss", "universal foss exception"),
    (
        "wxwindows-exception-3.1",
        "wxwindows",
        f"wxwindows (?:(?:library )?{_LICENSE_PATTERN}|exception)",
    ),
)

# Versioned licenses: label, keywords, name pattern, short name pattern (only matched with a version), and versions.
_LICENSE_FAMILIES = (
    (
        "apache",
        "apache",
        f"apache (?:software )?{_LICENSE_PATTERN}",
        "(?:under(?: the)?|identifier|licen[cs]e) apache",
        "1.0 1.1 2.0",
    ),
    ("mpl", "mozilla mpl", f"mozilla public {_LICENSE_PATTERN}", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse epl", f"eclipse public {_LICENSE_PATTERN}", "epl", "1.0 2.0"),
    (
        "eupl",
        "european eupl",
        f"european union public {_LICENSE_PATTERN}|eupl",
        "eupl",
        "1.0 1.1 1.2",
    ),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {_LICENSE_PATTERN}|cddl",
        "cddl",
        "1.0 1.1",
    ),
    (
        "afl",
        "academic afl",
        f"academic free {_LICENSE_PATTERN}",
        "identifier afl",
        "1.1 1.2 2.0 2.1 3.0",
    ),
    (
        "osl",
        "software osl",
        f"open software {_LICENSE_PATTERN}",
        "osl",
        "1.0 1.1 2.0 2.1 3.0",
    ),
    (
        "artistic",
        "artistic",
        f"artistic {_LICENSE_PATTERN}(?= v?\\d| version)|perl artistic {_LICENSE_PATTERN}",
        "artistic",
        "1.0 2.0",
    ),
    (
        "ecl",
        "educational ecl",
        f"educational community {_LICENSE_PATTERN}",
        "ecl",
        "1.0 2.0",
    ),
    (
        "efl",
        "eiffel efl",
        f"eiffel forum {_LICENSE_PATTERN}",
        "identifier efl",
        "1.0 2.0",
    ),
    (
        "apsl",
        "apple apsl",
        f"apple public source {_LICENSE_PATTERN}",
        "apsl",
        "1.0 1.1 1.2 2.0",
    ),
    ("ofl", "font ofl", f"(?:sil )?open font {_LICENSE_PATTERN}", "ofl", "1.0 1.1"),
    (
        "lppl",
        "latex lppl",
        f"latex project public {_LICENSE_PATTERN}|lppl",
        "lppl",
        "1.2 1.3a 1.3c",
    ),
    (
        "zpl",
        "zope zpl",
        f"zope public {_LICENSE_PATTERN}",
        "identifier zpl",
        "1.1 2.0 2.1",
    ),
    ("php", "php", f"php {_LICENSE_PATTERN}", "identifier php", "3.0 3.01"),
    ("cecill", "cecill", "cecill", "cecill", "1.1 2.0 2.1"),
    ("cpl", "common cpl", f"common public {_LICENSE_PATTERN}", "identifier cpl", "1.0"),
    (
        "cpal",
        "attribution cpal",
        f"common public attribution {_LICENSE_PATTERN}",
        "cpal",
        "1.0",
    ),
    (
        "rpl",
        "reciprocal rpl",
        f"reciprocal public {_LICENSE_PATTERN}",
        "identifier rpl",
        "1.1 1.5",
    ),
    (
        "npl",
        "netscape npl",
        f"netscape public {_LICENSE_PATTERN}",
        "identifier npl",
        "1.0 1.1",
    ),
    ("bsl", "boost bsl", f"boost software {_LICENSE_PATTERN}", "identifier bsl", "1.0"),
    ("busl", "business busl", f"business source {_LICENSE_PATTERN}", "busl", "1.1"),
    (
        "sspl",
        "server sspl",
        f"server side public {_LICENSE_PATTERN}|sspl",
        "sspl",
        "1.0",
    ),
    ("elastic", "elastic", f"elastic {_LICENSE_PATTERN}", "identifier elastic", "2.0"),
    ("upl", "permissive upl", f"universal permissive {_LICENSE_PATTERN}", "upl", "1.0"),
    (
        "mulanpsl",
        "mulan mulanpsl",
        f"mulan (?:permissive software {_LICENSE_PATTERN}|psl)",
        "mulanpsl",
        "1.0 2.0",
    ),
    ("odbl", "database odbl", f"open database {_LICENSE_PATTERN}|odbl", "odbl", "1.0"),
    (
        "odc-by",
        "commons odc",
        f"open data commons attribution {_LICENSE_PATTERN}|odc by",
        "odc by",
        "1.0",
    ),
    (
        "pddl",
        "dedication pddl",
        f"public domain dedication and {_LICENSE_PATTERN}",
        "identifier pddl",
        "1.0",
    ),
    (
        "cdla-permissive",
        "permissive",
        "(?:community data license agreement|cdla) permissive",
        "cdla permissive",
        "1.0 2.0",
    ),
    (
        "cdla-sharing",
        "sharing",
        "(?:community data license agreement|cdla) sharing",
        "cdla sharing",
        "1.0",
    ),
    (
        "ogl-uk",
        "government ogl",
        "open government licence(?! canada)",
        "ogl(?: uk)?",
        "1.0 2.0 3.0",
    ),
    ("etalab", "ouverte etalab", "licence ouverte", "etalab", "2.0"),
    (
        "nlod",
        "norwegian nlod",
        f"norwegian {_LICENSE_PATTERN} for open government data",
        "nlod",
        "1.0 2.0",
    ),
    (
        "lal",
        "art lal",
        f"licence art libre|free art {_LICENSE_PATTERN}",
        "identifier lal",
        "1.2 1.3",
    ),
    (
        "cern-ohl",
        "cern",
        f"cern (?:open hardware {_LICENSE_PATTERN}|ohl)",
        "cern ohl",
        "1.1 1.2",
    ),
)

# GNU licenses, whose notices may include an "or later" clause: label, keywords, name pattern, and versions.
_GNU_FAMILIES = (
    (
        "agpl",
        "affero agpl",
        f"affero (?:general public {_LICENSE_PATTERN}|gpl)|agpl",
        "1.0 3.0",
    ),
    (
        "lgpl",
        "lesser library lgpl",
        f"(?:lesser|library) (?:general public {_LICENSE_PATTERN}|gpl)|lgpl",
        "2.0 2.1 3.0",
    ),
    (
        "gpl",
        "general gpl",
        f"general public {_LICENSE_PATTERN}(?: gpl)?|gpl",
        "1.0 2.0 3.0",
    ),
    (
        "gfdl",
        "documentation gfdl",
        f"free documentation {_LICENSE_PATTERN}|gfdl",
        "1.1 1.2 1.3",
    ),
)

_CREATIVE_COMMONS_VARIANTS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CREATIVE_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
_CREATIVE_COMMONS_TERMS = {
    "by": "(?:by|attribution|namensnennung|atribución|reconocimiento)",
    "nc": "(?:nc|non ?commercial|nicht kommerziell|no ?comercial|pas d utilisation commerciale)",
    "nd": "(?:nd|no ?deriv(?:s|atives|ative works)|keine bearbeitung(?:en)?|sin ?derivadas|pas de modification)",
    "sa": "(?:sa|share ?alike|weitergabe unter gleichen bedingungen|compartir ?igual)",
}

# Licenses and notices matched by name only.
_NAME_RULES = (
    LicenseRule(
        "mit",
        "mit",
        f"mit {_LICENSE_PATTERN}d?|der mit lizenz|licen(?:ce|se|cia) mit|identifier mit",
    ),
    LicenseRule("mit", "expat", f"expat {_LICENSE_PATTERN}"),
    LicenseRule("mit", "opensource", "opensource org licenses? mit"),
    LicenseRule("x11", "x11", f"x11 {_LICENSE_PATTERN}|identifier x11"),
    LicenseRule("isc", "isc", f"isc {_LICENSE_PATTERN}|identifier isc"),
    LicenseRule("bsd", "bsd", f"bsd(?: style| like)? {_LICENSE_PATTERN}d?"),
    LicenseRule(
        "0bsd", "0bsd bsd", "0bsd|(?:zero|0) clause bsd|bsd zero clause", VERSION
    ),
    LicenseRule(
        "bsd-2-clause",
        "bsd",
        "bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd",
        VERSION,
    ),
    LicenseRule("bsd-2-clause", "freebsd", f"freebsd {_LICENSE_PATTERN}", VERSION),
    LicenseRule(
        "bsd-3-clause",
        "bsd",
        "bsd (?:3|three) clause|(?:(?:3|three) clause|new|modified|revised) bsd",
        VERSION,
    ),
    LicenseRule(
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE_PATTERN}",
        VERSION,
    ),
    LicenseRule("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent", VERSION),
    LicenseRule(
        "bsd-3-clause-clear",
        "bsd",
        f"bsd 3 clause clear|clear bsd {_LICENSE_PATTERN}",
        VERSION,
    ),
    LicenseRule("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE_PATTERN}|identifier zlib"),
    LicenseRule("unlicense", "unlicense", "unlicense"),
    LicenseRule("wtfpl", "wtfpl", "wtfpl"),
    LicenseRule("beerware", "beerware beer", f"beerware|beer ware {_LICENSE_PATTERN}"),
    LicenseRule("ms-pl", "microsoft pl", f"microsoft public {_LICENSE_PATTERN}|ms pl"),
    LicenseRule(
        "ms-rl", "microsoft rl", f"microsoft reciprocal {_LICENSE_PATTERN}|ms rl"
    ),
    LicenseRule(
        "ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE_PATTERN}|identifier ncsa"
    ),
    LicenseRule("postgresql", "postgresql", f"postgresql {_LICENSE_PATTERN}"),
    LicenseRule(
        "psf-2.0",
        "python psf",
        f"python software foundation {_LICENSE_PATTERN}|psf (?:{_LICENSE_PATTERN}|2 0)",
    ),
    LicenseRule("ruby", "ruby", f"ruby(?: s)? {_LICENSE_PATTERN}"),
    LicenseRule("vim", "vim", f"vim {_LICENSE_PATTERN}"),
    LicenseRule("openssl", "openssl", f"openssl {_LICENSE_PATTERN}"),
    LicenseRule("oldap", "openldap", f"openldap public {_LICENSE_PATTERN}"),
    LicenseRule("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE_PATTERN}"),
    LicenseRule("qpl-1.0", "q qpl", f"q public {_LICENSE_PATTERN}|qpl 1 0"),
    LicenseRule("ipl-1.0", "ibm", f"ibm public {_LICENSE_PATTERN}"),
    LicenseRule("spl-1.0", "sun", f"sun public {_LICENSE_PATTERN}"),
    LicenseRule("nasa-1.3", "nasa", "nasa open source agreement"),
    LicenseRule(
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE_PATTERN}",
    ),
    LicenseRule("unicode", "unicode", f"unicode(?: inc)? {_LICENSE_PATTERN}"),
    LicenseRule(
        "blueoak-1.0.0",
        "oak blueoak",
        f"blue oak model {_LICENSE_PATTERN}|blueoak 1 0 0",
    ),
    LicenseRule("artistic", "perl", "under the same terms as perl itself"),
    LicenseRule("cecill-b", "cecill", "cecill b", VERSION),
    LicenseRule("cecill-c", "cecill", "cecill c", VERSION),
    LicenseRule("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    LicenseRule("polyform-small-business", "polyform", "polyform small business"),
    LicenseRule(
        "commons-clause", "commons", f"commons clause(?: {_LICENSE_PATTERN} condition)?"
    ),
    LicenseRule("hippocratic", "hippocratic", f"hippocratic {_LICENSE_PATTERN}"),
    LicenseRule("openrail", "openrail rail", "openrail(?: m)?|open rail m"),
    LicenseRule("ogl-canada", "canada", f"open government {_LICENSE_PATTERN} canada"),
    LicenseRule("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    LicenseRule("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
    LicenseRule("opl", "publication", f"open publication {_LICENSE_PATTERN}"),
    LicenseRule("aal", "assurance", f"attribution assurance {_LICENSE_PATTERN}"),
    LicenseRule("aladdin", "aladdin", f"aladdin free public {_LICENSE_PATTERN}"),
    LicenseRule("apl-1.0", "adaptive", f"adaptive public {_LICENSE_PATTERN}"),
    LicenseRule(
        "bittorrent", "bittorrent", f"bittorrent open source {_LICENSE_PATTERN}"
    ),
    LicenseRule("cal-1.0", "autonomy", f"cryptographic autonomy {_LICENSE_PATTERN}"),
    LicenseRule(
        "catosl-1.1",
        "trusted catosl",
        f"computer associates trusted open source {_LICENSE_PATTERN}|catosl",
    ),
    LicenseRule(
        "clartistic",
        "clarified clartistic",
        f"clarified artistic {_LICENSE_PATTERN}|clartistic",
    ),
    LicenseRule(
        "cnri-python", "cnri", f"cnri (?:python|open source) {_LICENSE_PATTERN}"
    ),
    LicenseRule("condor-1.1", "condor", f"condor public {_LICENSE_PATTERN}"),
    LicenseRule(
        "cpol-1.02", "project cpol", f"code project open {_LICENSE_PATTERN}|cpol 1 02"
    ),
    LicenseRule("d-fsl-1.0", "lizenz", "deutschen? freien? software lizenz"),
    LicenseRule("entessa", "entessa", f"entessa public {_LICENSE_PATTERN}"),
    LicenseRule("erlpl-1.1", "erlang erlpl", f"erlang public {_LICENSE_PATTERN}|erlpl"),
    LicenseRule("eudatagrid", "datagrid", f"eu datagrid software {_LICENSE_PATTERN}"),
    LicenseRule("frameworx-1.0", "frameworx", f"frameworx open {_LICENSE_PATTERN}"),
    LicenseRule("gsoap-1.3b", "gsoap", f"gsoap public {_LICENSE_PATTERN}"),
    LicenseRule("imagemagick", "imagemagick", f"imagemagick {_LICENSE_PATTERN}"),
    LicenseRule("interbase-1.0", "interbase", f"interbase public {_LICENSE_PATTERN}"),
    LicenseRule("liliq", "libre liliq", "licence libre du qu[ée]bec|liliq"),
    LicenseRule("lpl", "lucent", f"lucent public {_LICENSE_PATTERN}"),
    LicenseRule("miros", "miros", f"miros {_LICENSE_PATTERN}|identifier miros"),
    LicenseRule("ngpl", "nethack", f"nethack general public {_LICENSE_PATTERN}"),
    LicenseRule("nokia", "nokia", f"nokia open source {_LICENSE_PATTERN}"),
    LicenseRule(
        "nposl-3.0",
        "profit nonprofit nposl",
        f"non ?profit open software {_LICENSE_PATTERN}|nposl",
        GRANT,
    ),
    LicenseRule("oclc-2.0", "oclc", f"oclc research public {_LICENSE_PATTERN}"),
    LicenseRule(
        "ogtsl", "suite ogtsl", f"open group test suite {_LICENSE_PATTERN}|ogtsl"
    ),
    LicenseRule("oset-pl-2.1", "oset", f"oset public {_LICENSE_PATTERN}"),
    LicenseRule(
        "rpsl-1.0", "realnetworks", f"realnetworks public source {_LICENSE_PATTERN}"
    ),
    LicenseRule(
        "rscpl", "ricoh rscpl", f"ricoh source code public {_LICENSE_PATTERN}|rscpl"
    ),
    LicenseRule("sendmail", "sendmail", f"sendmail {_LICENSE_PATTERN}"),
    LicenseRule("sgi-b", "sgi", f"sgi free software {_LICENSE_PATTERN} b"),
    LicenseRule(
        "sissl",
        "industry sissl",
        f"sun industry standards source {_LICENSE_PATTERN}|sissl",
    ),
    LicenseRule("vsl-1.0", "vovida", f"vovida software {_LICENSE_PATTERN}"),
    LicenseRule("watcom-1.0", "watcom", f"open watcom public {_LICENSE_PATTERN}"),
    LicenseRule("xfree86-1.1", "xfree86", f"xfree86 (?:1 1 )?{_LICENSE_PATTERN}"),
    LicenseRule("ypl", "yahoo", f"yahoo public {_LICENSE_PATTERN}"),
    LicenseRule("zend-2.0", "zend", f"zend (?:engine )?{_LICENSE_PATTERN}"),
    LicenseRule("zimbra", "zimbra", f"zimbra public {_LICENSE_PATTERN}"),
    LicenseRule(
        "confluent-community", "confluent", f"confluent community {_LICENSE_PATTERN}"
    ),
    LicenseRule(
        "fsl", "functional fsl", f"functional source {_LICENSE_PATTERN}|identifier fsl"
    ),
    LicenseRule("parity", "parity", f"parity public {_LICENSE_PATTERN}"),
    LicenseRule("polyform-perimeter", "polyform", "polyform perimeter"),
    LicenseRule("polyform-shield", "polyform", "polyform shield"),
    LicenseRule("polyform-strict", "polyform", "polyform strict"),
    LicenseRule("prosperity", "prosperity", f"prosperity public {_LICENSE_PATTERN}"),
    LicenseRule(
        "rsal", "redis rsalv2", f"redis source available {_LICENSE_PATTERN}|rsalv2"
    ),
    LicenseRule("arphic-1999", "arphic", f"arphic public {_LICENSE_PATTERN}"),
    LicenseRule(
        "bitstream-vera",
        "bitstream",
        f"bitstream vera (?:fonts? )?(?:{_LICENSE_PATTERN}|copyright)",
    ),
    LicenseRule("gust-font", "gust", f"gust font {_LICENSE_PATTERN}"),
    LicenseRule("ipa", "ipa", f"ipa font {_LICENSE_PATTERN}"),
    LicenseRule("ubuntu-font-1.0", "ubuntu", f"ubuntu font {_LICENSE_PATTERN}"),
    LicenseRule("shl", "solderpad", f"solderpad (?:hardware )?{_LICENSE_PATTERN}"),
    LicenseRule(
        "tapr-ohl-1.0", "tapr", f"tapr (?:open hardware {_LICENSE_PATTERN}|ohl)"
    ),
    LicenseRule(
        "c-uda-1.0",
        "computational uda",
        "computational use of data agreement|c uda 1 0",
    ),
    LicenseRule("o-uda-1.0", "agreement uda", "open use of data agreement|o uda 1 0"),
    LicenseRule("iodl", "italian iodl", f"italian open data {_LICENSE_PATTERN}|iodl"),
    LicenseRule(
        "kogl",
        "korea kogl",
        f"korea open government {_LICENSE_PATTERN}|kogl type [1234]",
    ),
    LicenseRule("opl-uk-3.0", "parliament", f"open parliament {_LICENSE_PATTERN}"),
    LicenseRule("crown-copyright", "crown", "crown copyright", MENTION),
    LicenseRule(
        "cc0-1.0",
        "cc0 zero",
        "cc0(?: 1 0)?|(?:cc|creative commons|publicdomain) zero(?: 1 0)?",
        VERSION,
    ),
    LicenseRule("public-domain", "domain publicdomain", "public ?domain mark"),
    LicenseRule(
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    ),
    LicenseRule("public-domain", "domain", "public domain", MENTION),
    LicenseRule("public-domain", "gemeinfrei", "gemeinfrei", MENTION),
    LicenseRule(
        "public-domain",
        "domaine dominio",
        "(?:dans le|du) domaine public|(?:de|en el) dominio público",
        MENTION,
    ),
    LicenseRule("creative-commons", "commons", "creative commons", MENTION),
    LicenseRule("reserved", "droits", "tous droits r[ée]serv[ée]s", MENTION),
    LicenseRule("reserved", "vorbehalten", "alle rechte vorbehalten", MENTION),
    LicenseRule(
        "reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
        MENTION,
    ),
    LicenseRule(
        "reserved", "riservati", "tutti i diritti (?:sono )?riservati", MENTION
    ),
    LicenseRule("reserved", "voorbehouden", "alle rechten voorbehouden", MENTION),
    LicenseRule("reserved", "zastrzeżone", "wszelkie prawa zastrzeżone", MENTION),
    LicenseRule("reserved", "защищены", "все права защищены", MENTION),
    LicenseRule("reserved", "захищені", "[ву]сі права захищені", MENTION),
    LicenseRule("reserved", "vyhrazena", "všechna práva vyhrazena", MENTION),
    LicenseRule("reserved", "fenntartva", "minden jog fenntartva", MENTION),
    LicenseRule(
        "reserved", "rezervate", "toate drepturile (?:sunt )?rezervate", MENTION
    ),
    LicenseRule("reserved", "reservats", "tots els drets reservats", MENTION),
    LicenseRule(
        "reserved",
        "rättigheter",
        "alla rättigheter (?:förbehållna|förbehålles|reserverade)",
        MENTION,
    ),
    LicenseRule(
        "reserved",
        "rettigheder rettigheter",
        "alle rettighe[dt]er (?:forbeholdes|forbeholdt|reservert)",
        MENTION,
    ),
    LicenseRule("reserved", "pidätetään", "kaikki oikeudet pidätetään", MENTION),
    LicenseRule("reserved", "saklıdır", "(?:tüm hakları|her hakkı) saklıdır", MENTION),
    LicenseRule("reserved", "dilindungi", "hak cipta dilindungi", MENTION),
    LicenseRule(
        "copyright", "copyright ©", r"(?:copyright(?: c| ©)?|©) (?:19|20)\d\d", MENTION
    ),
    LicenseRule(
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    LicenseRule("proprietary", "reproduced", r"no part of this \w+ may be reproduced"),
    LicenseRule(
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction|use)(?: [^ ]+){0,9}? prohibited",
    ),
    LicenseRule(
        "proprietary",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    LicenseRule(
        "proprietary", "eula agreement", f"end user {_LICENSE_PATTERN} agreement|eula"
    ),
    LicenseRule(
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal )?non ?commercial (?:use|purposes) only",
    ),
    LicenseRule(
        "research-only", "research", "for (?:academic )?research (?:use|purposes) only"
    ),
    LicenseRule(
        "no-text-mining",
        "mining",
        "including (?:those|rights) for text and data mining",
    ),
    LicenseRule(
        "no-model-training",
        "train training",
        "(?:may|must) not be used (?:to train|for training)",
    ),
)


def _build_versioned_rule(
    label: str, keywords: str, name_pattern: str, version: str
) -> LicenseRule:
    """Build a rule matching a name and version, including forms like "GPLv3". A trailing ".0" is optional if no digit follows."""
    major, minor = version.split(".")
    version_pattern = (
        rf"{major}(?: 0|(?! \d(?: |$)))" if minor == "0" else f"{major} {minor}"
    )
    all_keywords = " ".join(
        f"{keyword} {keyword}v{major}" for keyword in keywords.split()
    )
    return LicenseRule(
        f"{label}-{version}",
        all_keywords,
        f"(?:{name_pattern})(?: version | ver | v | v|v| ){version_pattern}",
        VERSION,
    )


def _build_family_rules(
    label: str, keywords: str, name_pattern: str, short_name_pattern: str, versions: str
) -> Iterator[LicenseRule]:
    for version in versions.split():
        yield _build_versioned_rule(
            label, keywords, f"{name_pattern}|{short_name_pattern}", version
        )
    yield LicenseRule(label, keywords, name_pattern)


def _build_gnu_family_rules(
    label: str, keywords: str, name_pattern: str, versions: str
) -> Iterator[LicenseRule]:
    notice_pattern = f"(?:{name_pattern})(?: as published by the free software foundation)?(?: either)?"
    or_later_pattern = f"(?: of the {_LICENSE_PATTERN})? or(?: at your option)?(?: any)? (?:later|newer|higher)"
    for version in versions.split():
        base_rule = _build_versioned_rule(label, keywords, notice_pattern, version)
        yield LicenseRule(
            f"{base_rule.label}-or-later",
            base_rule.keywords,
            base_rule.pattern + or_later_pattern,
            GRANT,
        )
    yield from _build_family_rules(
        label, keywords, name_pattern, notice_pattern, versions
    )


def _build_creative_commons_rules(variant: str) -> Iterator[LicenseRule]:
    terms_pattern = " ".join(
        _CREATIVE_COMMONS_TERMS[term] for term in variant.split("-")
    )
    name_pattern = f"(?:cc|creative commons(?: {_LICENSE_PATTERN})?|creativecommons org licenses) {terms_pattern}"
    return _build_family_rules(
        f"cc-{variant}",
        "cc commons creativecommons",
        name_pattern,
        f"{name_pattern} {_LICENSE_PATTERN}",
        _CREATIVE_COMMONS_VERSIONS,
    )


# Order matters: when two rules of equal priority match the same span, the earlier rule takes precedence.
DEFAULT_RULES = (
    *(
        LicenseRule(None, keywords, pattern, DENIAL)
        for keywords, pattern in _DENIAL_PATTERNS
    ),
    *(
        LicenseRule(*rule_args, GRANT)
        for rule_args in (*_GRANT_PATTERNS, *_EXCEPTION_PATTERNS)
    ),
    *(rule for family in _GNU_FAMILIES for rule in _build_gnu_family_rules(*family)),
    *(
        rule
        for variant in _CREATIVE_COMMONS_VARIANTS
        for rule in _build_creative_commons_rules(variant)
    ),
    *(rule for family in _LICENSE_FAMILIES for rule in _build_family_rules(*family)),
    *_NAME_RULES,
    *PHRASE_RULES,
)
